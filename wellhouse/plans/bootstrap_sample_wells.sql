-- Wells of the fixed 200-completion Kenai sample.
WITH sample AS (SELECT * FROM completions WHERE contains(lower(AREA_NAME), 'kenai') ORDER BY WELL_KEY LIMIT 200),
ranked AS (SELECT *, CAST(CASE WHEN TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 > 50 THEN 0 ELSE TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 END AS INTEGER) AS RNK FROM sample)
SELECT substr(WELL_KEY, 1, 12) AS WELL_KEY, WELLHEAD_UWI, API_FM, AREA_NAME, FIELD_NAME, WELL_NAME,
       WELLHEAD_LATITUDE, WELLHEAD_LONGITUDE, SANDFACE_LATITUDE, SANDFACE_LONGITUDE, RESERVOIR_NAME,
       OPERATOR, TOP_PERF_MD, BOTTOM_PERF_MD, STATE, COUNTY_PARRISH
FROM ranked
QUALIFY row_number() OVER (PARTITION BY substr(WELL_KEY, 1, 12) ORDER BY RNK DESC NULLS LAST,
    AREA_NAME ASC NULLS FIRST, FIELD_NAME ASC NULLS FIRST, WELL_KEY) = 1
