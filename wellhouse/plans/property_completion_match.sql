-- Whether each property names a completion, a parent well or nothing.
SELECT p.propnum, p.ENERTIA_CODE, m.MATCH, CASE WHEN m.MATCH <> 'none' THEN substr(p.ENERTIA_CODE, 1, 12) END AS PARENT_KEY
FROM econ_properties p,
LATERAL (SELECT CASE WHEN EXISTS (SELECT 1 FROM completions c WHERE c.WELL_KEY = p.ENERTIA_CODE) THEN 'completion'
                     WHEN EXISTS (SELECT 1 FROM completions c WHERE substr(c.WELL_KEY, 1, 12) = p.ENERTIA_CODE) THEN 'parent'
                     ELSE 'none' END AS MATCH) m
