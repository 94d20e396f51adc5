-- Every reading of the sampled completions, re-keyed to the parent.
WITH sample AS (SELECT * FROM completions WHERE contains(lower(AREA_NAME), 'kenai') ORDER BY WELL_KEY LIMIT 200)
SELECT substr(p.WELL_KEY, 1, 12) AS WELL_KEY, CAST(p.DATE_TIME AS DATE) AS DATE_TIME, p.GAS_PRODUCTION_VOLUME, p.OIL_PRODUCTION_VOLUME, p.WATER_PRODUCTION_VOLUME, p.WATER_INJECTION_VOLUME, p.GAS_INJECTION_VOLUME, p.GAS_LIFT_INJECTION_VOLUME, p.TUBING_PRESSURE, p.CASING_PRESSURE
FROM completion_production p WHERE p.WELL_KEY IN (SELECT WELL_KEY FROM sample)
