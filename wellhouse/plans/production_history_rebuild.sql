-- Daily production per in-scope parent well up to the last settled day
-- (as of 2024-12-31): volumes summed, pressures maximised with null as 0.
WITH wells AS (
    SELECT DISTINCT substr(WELL_KEY, 1, 12) AS WELL_KEY
    FROM completions
    WHERE lower(rtrim(AREA_NAME)) IN ('kenai - ken', 'cook inlet offshore - cio')
),
matched AS (
    SELECT w.WELL_KEY, CAST(p.DATE_TIME AS DATE) AS DATE_TIME, p.*
    FROM completion_production p
    JOIN wells w ON starts_with(p.WELL_KEY, w.WELL_KEY)
    WHERE CAST(p.DATE_TIME AS DATE) < DATE '2024-12-30'
)
SELECT WELL_KEY, DATE_TIME,
       sum(GAS_PRODUCTION_VOLUME) AS GAS_PRODUCTION_VOLUME,
       sum(OIL_PRODUCTION_VOLUME) AS OIL_PRODUCTION_VOLUME,
       sum(WATER_PRODUCTION_VOLUME) AS WATER_PRODUCTION_VOLUME,
       sum(WATER_INJECTION_VOLUME) AS WATER_INJECTION_VOLUME,
       sum(GAS_INJECTION_VOLUME) AS GAS_INJECTION_VOLUME,
       sum(GAS_LIFT_INJECTION_VOLUME) AS GAS_LIFT_INJECTION_VOLUME,
       coalesce(max(TUBING_PRESSURE), 0) AS TUBING_PRESSURE,
       coalesce(max(CASING_PRESSURE), 0) AS CASING_PRESSURE
FROM matched
GROUP BY 1, 2
