-- Identical readings delivered more than once.
SELECT WELL_KEY, DATE_TIME, GAS_PRODUCTION_VOLUME, OIL_PRODUCTION_VOLUME, WATER_PRODUCTION_VOLUME, WATER_INJECTION_VOLUME, GAS_INJECTION_VOLUME, GAS_LIFT_INJECTION_VOLUME, TUBING_PRESSURE, CASING_PRESSURE, RECORDED_AT, count(*) AS COPIES FROM completion_production GROUP BY ALL HAVING count(*) > 1
