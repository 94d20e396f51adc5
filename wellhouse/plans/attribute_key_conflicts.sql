-- Attribute keys given more than once.
WITH g AS (
    SELECT WELL_KEY, count(*) AS ROWS,
           count(DISTINCT coalesce(PrimaryFluid, chr(1)) || chr(2) || coalesce(ENERTIA_CODE, chr(1)) || chr(2)
                 || coalesce(SubLayer, chr(1)) || chr(2) || coalesce(Formation, chr(1))) AS V
    FROM well_attributes GROUP BY 1 HAVING count(*) > 1
)
SELECT g.WELL_KEY, g.ROWS, g.V > 1 AS CONFLICTING,
       EXISTS (SELECT 1 FROM completions c WHERE c.WELL_KEY = g.WELL_KEY) AS KNOWN
FROM g
