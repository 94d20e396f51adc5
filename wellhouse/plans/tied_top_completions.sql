-- Completions sharing the highest rank of their in-scope parent.
WITH s AS (SELECT WELL_KEY, substr(WELL_KEY, 1, 12) AS PARENT_KEY, CAST(CASE WHEN TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 > 50 THEN 0 ELSE TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 END AS INTEGER) AS COMPLETION_RANK
           FROM completions WHERE lower(rtrim(AREA_NAME)) IN ('kenai - ken', 'cook inlet offshore - cio')),
top AS (SELECT *, max(COMPLETION_RANK) OVER (PARTITION BY PARENT_KEY) AS TOP_RANK FROM s),
tied AS (SELECT * FROM top WHERE COMPLETION_RANK IS NOT DISTINCT FROM TOP_RANK)
SELECT WELL_KEY, PARENT_KEY, COMPLETION_RANK, count(*) OVER (PARTITION BY PARENT_KEY) AS TOP_COUNT FROM tied
