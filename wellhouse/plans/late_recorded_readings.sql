-- Readings recorded too late for the daily load.
WITH r AS (SELECT WELL_KEY, RECORDED_AT >= CAST(CAST(DATE_TIME AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS LATE,
                  date_diff('day', CAST(DATE_TIME AS DATE), CAST(RECORDED_AT AS DATE)) AS DELAY
           FROM completion_production)
SELECT WELL_KEY, count(*) FILTER (WHERE LATE) AS LATE_ROWS, count(*) AS ALL_ROWS,
       CAST(max(DELAY) FILTER (WHERE LATE) AS INTEGER) AS MAX_DELAY_DAYS
FROM r GROUP BY 1 HAVING count(*) FILTER (WHERE LATE) > 0
