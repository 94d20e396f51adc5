-- Reading keys naming no completion.
SELECT p.WELL_KEY, count(*) AS ROWS, min(CAST(p.DATE_TIME AS DATE)) AS FIRST_DAY, max(CAST(p.DATE_TIME AS DATE)) AS LAST_DAY,
       EXISTS (SELECT 1 FROM completions c WHERE substr(c.WELL_KEY, 1, 12) = substr(p.WELL_KEY, 1, 12)) AS PARENT_KNOWN
FROM completion_production p
WHERE p.WELL_KEY NOT IN (SELECT WELL_KEY FROM completions)
GROUP BY p.WELL_KEY
