-- Completion rows the well table cannot take or that contradict themselves.
WITH c AS (
    SELECT WELL_KEY,
           NOT coalesce(regexp_full_match(WELL_KEY, '[0-9]{12}\.[0-9]{2}'), false) AS BAD_SUFFIX,
           coalesce(TOP_PERF_MD > BOTTOM_PERF_MD, false) AS PERF_SWAPPED,
           (coalesce(length(WELL_KEY) > 50, false) OR coalesce(length(WELLHEAD_UWI) > 50, false) OR coalesce(length(STATE) > 50, false) OR coalesce(length(COUNTY_PARRISH) > 50, false) OR coalesce(length(AREA_NAME) > 50, false) OR coalesce(length(FIELD_NAME) > 50, false) OR coalesce(length(WELL_NAME) > 50, false) OR coalesce(length(API_FM) > 50, false) OR coalesce(length(RESERVOIR_NAME) > 50, false) OR coalesce(length(OPERATOR) > 50, false)) AS TEXT_TOO_LONG,
           (WELLHEAD_UWI IS NULL OR NOT coalesce(regexp_full_match(trim(replace(WELLHEAD_UWI, '-', '')), '[0-9]{14}'), false)) AS NO_UWI,
           trim(replace(WELLHEAD_UWI, '-', '')) AS U
    FROM completions
)
SELECT WELL_KEY, BAD_SUFFIX, PERF_SWAPPED, TEXT_TOO_LONG, NO_UWI,
       (NOT NO_UWI AND NOT starts_with(U, substr(WELL_KEY, 1, 12))) AS UWI_MISMATCH
FROM c WHERE BAD_SUFFIX OR PERF_SWAPPED OR TEXT_TOO_LONG OR NO_UWI OR (NOT NO_UWI AND NOT starts_with(U, substr(WELL_KEY, 1, 12)))
