-- Each well's forecast initial gas rate, summed over its properties, against its actual average daily gas of the start month.
WITH scenario_lines AS (
    SELECT WELL_KEY AS propnum, upper(rtrim(QUALIFIER)) AS SCENARIO, SEQUENCE, KEYWORD, EXPRESSION,
           string_split_regex(trim(EXPRESSION), ' +') AS t
    FROM decline_lines
    WHERE lower(rtrim(QUALIFIER)) IN ('plan23', 'ns0118', 'ns0119', 'ns0120', 'ns0121', 'ns0122', 'ns0718', 'ns0719', 'ns0720', 'ns0721', 'ns0722')
),
start AS (
    SELECT propnum, SCENARIO, min(CASE WHEN KEYWORD = 'START' THEN CAST(try_strptime(t[1], '%m/%Y') AS DATE) END) AS START_MONTH
    FROM scenario_lines GROUP BY 1, 2
),
gas AS (
    SELECT propnum, SCENARIO, TRY_CAST(t[1] AS DOUBLE) AS RATE FROM scenario_lines WHERE KEYWORD = 'GAS'
    QUALIFY row_number() OVER (PARTITION BY propnum, SCENARIO ORDER BY SEQUENCE IS NULL, SEQUENCE, EXPRESSION) = 1
),
forecasts AS (
    SELECT substr(p.ENERTIA_CODE, 1, 12) AS WELL_KEY, s.SCENARIO, s.START_MONTH, sum(g.RATE) AS FORECAST_RATE
    FROM start s JOIN econ_properties p ON p.propnum = s.propnum
    LEFT JOIN gas g ON g.propnum = s.propnum AND g.SCENARIO = s.SCENARIO
    WHERE lower(rtrim(p.AREA)) IN ('ken', 'cio') AND lower(rtrim(p.RSV_CAT)) = '1pdp'
    GROUP BY 1, 2, 3
),
wells AS (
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
),
monthly AS (SELECT WELL_KEY, CAST(date_trunc('month', DATE_TIME) AS DATE) AS M, avg(GAS_PRODUCTION_VOLUME) AS ACTUAL_RATE FROM history GROUP BY 1, 2)
SELECT f.WELL_KEY, f.SCENARIO, f.START_MONTH, f.FORECAST_RATE, m.ACTUAL_RATE,
       CASE WHEN f.FORECAST_RATE <> 0 THEN m.ACTUAL_RATE / f.FORECAST_RATE END AS ACTUAL_TO_FORECAST
FROM forecasts f LEFT JOIN monthly m ON m.WELL_KEY = f.WELL_KEY AND m.M = f.START_MONTH
