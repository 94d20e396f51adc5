-- Gas of each production month as known at the end of each recording month.
WITH v AS (
    SELECT WELL_KEY, DATE_TIME, RECORDED_AT, GAS_PRODUCTION_VOLUME AS GAS,
           CAST(date_trunc('month', DATE_TIME) AS DATE) AS MONTH,
           CAST(date_trunc('month', RECORDED_AT) AS DATE) AS RECORDED_MONTH
    FROM completion_production
),
held AS (
    SELECT m.MONTH, m.RECORDED_MONTH, v.GAS
    FROM (SELECT DISTINCT MONTH, RECORDED_MONTH FROM v) m
    JOIN v ON v.MONTH = m.MONTH AND v.RECORDED_MONTH <= m.RECORDED_MONTH
    QUALIFY row_number() OVER (PARTITION BY m.MONTH, m.RECORDED_MONTH, v.WELL_KEY, v.DATE_TIME
        ORDER BY v.RECORDED_AT DESC, v.GAS DESC NULLS LAST) = 1
),
known AS (
    SELECT MONTH, RECORDED_MONTH, count(*) AS KNOWN_READINGS, sum(coalesce(GAS, 0)) AS KNOWN_GAS FROM held GROUP BY ALL
)
SELECT *, KNOWN_GAS / nullif(last_value(KNOWN_GAS) OVER (PARTITION BY MONTH ORDER BY RECORDED_MONTH
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS SHARE
FROM known
