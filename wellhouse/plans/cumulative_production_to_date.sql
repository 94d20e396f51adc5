-- Running cumulative gas, oil and water per well.
WITH wells AS (
    SELECT DISTINCT substr(WELL_KEY, 1, 12) AS WELL_KEY FROM completions WHERE lower(rtrim(AREA_NAME)) IN ('kenai - ken', 'cook inlet offshore - cio')
),
history AS (
    SELECT w.WELL_KEY, CAST(p.DATE_TIME AS DATE) AS DATE_TIME,
       sum(p.GAS_PRODUCTION_VOLUME) AS GAS_PRODUCTION_VOLUME,
       sum(p.OIL_PRODUCTION_VOLUME) AS OIL_PRODUCTION_VOLUME,
       sum(p.WATER_PRODUCTION_VOLUME) AS WATER_PRODUCTION_VOLUME,
       sum(p.WATER_INJECTION_VOLUME) AS WATER_INJECTION_VOLUME,
       sum(p.GAS_INJECTION_VOLUME) AS GAS_INJECTION_VOLUME,
       sum(p.GAS_LIFT_INJECTION_VOLUME) AS GAS_LIFT_INJECTION_VOLUME,
       coalesce(max(p.TUBING_PRESSURE), 0) AS TUBING_PRESSURE,
       coalesce(max(p.CASING_PRESSURE), 0) AS CASING_PRESSURE
    FROM completion_production p JOIN wells w ON starts_with(p.WELL_KEY, w.WELL_KEY)
    WHERE CAST(p.DATE_TIME AS DATE) < DATE '2024-12-30'
    GROUP BY 1, 2
)
SELECT WELL_KEY, DATE_TIME,
       sum(coalesce(GAS_PRODUCTION_VOLUME, 0)) OVER w AS CUM_GAS,
       sum(coalesce(OIL_PRODUCTION_VOLUME, 0)) OVER w AS CUM_OIL,
       sum(coalesce(WATER_PRODUCTION_VOLUME, 0)) OVER w AS CUM_WATER
FROM history WINDOW w AS (PARTITION BY WELL_KEY ORDER BY DATE_TIME ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
