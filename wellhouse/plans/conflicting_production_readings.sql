-- Readings of one time in several versions.
WITH d AS (SELECT DISTINCT WELL_KEY, DATE_TIME, GAS_PRODUCTION_VOLUME, OIL_PRODUCTION_VOLUME, WATER_PRODUCTION_VOLUME, WATER_INJECTION_VOLUME, GAS_INJECTION_VOLUME, GAS_LIFT_INJECTION_VOLUME, TUBING_PRESSURE, CASING_PRESSURE, RECORDED_AT FROM completion_production)
SELECT WELL_KEY, DATE_TIME, count(*) AS VERSIONS, min(RECORDED_AT) AS FIRST_RECORDED_AT,
       max(RECORDED_AT) AS LAST_RECORDED_AT, min(GAS_PRODUCTION_VOLUME) AS GAS_MIN, max(GAS_PRODUCTION_VOLUME) AS GAS_MAX
FROM d GROUP BY 1, 2 HAVING count(*) > 1
