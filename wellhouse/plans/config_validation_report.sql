-- Accepted or first broken rule per submission.
WITH r AS (SELECT request_id, CASE WHEN WELL_KEY IS NULL OR WELL_KEY = '' THEN 'well'
            WHEN CONFIG_NAME IS NULL OR CONFIG_NAME = '' THEN 'name_empty'
            WHEN length(CONFIG_NAME) > 20 THEN 'name_too_long'
            WHEN NOT coalesce(regexp_full_match(trim(DATUM_MD_DEPTH), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) THEN 'datum_depth'
            WHEN NOT coalesce(regexp_full_match(trim(WELLHEAD_TEMPERATURE), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) THEN 'wellhead_temperature'
            WHEN NOT coalesce(regexp_full_match(trim(SANDFACE_TEMPERATURE), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) THEN 'sandface_temperature'
            WHEN lower(trim(coalesce(FLOW_PATH, ''))) NOT IN ('', 'tubing', 'annulus', 'both', 'casing') THEN 'flow_path'
       END AS REASON FROM config_requests)
SELECT request_id, REASON IS NULL AS ACCEPTED, REASON FROM r
