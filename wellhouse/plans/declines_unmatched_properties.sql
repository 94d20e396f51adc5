-- Lines without a property, and proved producing properties without lines.
SELECT 'orphan_lines' AS KIND, WELL_KEY AS KEY, count(*) AS LINES
FROM decline_lines WHERE WELL_KEY NOT IN (SELECT propnum FROM econ_properties) GROUP BY WELL_KEY
UNION ALL
SELECT 'no_lines', propnum, 0 FROM econ_properties
WHERE lower(rtrim(AREA)) IN ('ken', 'cio') AND lower(rtrim(RSV_CAT)) = '1pdp'
  AND propnum NOT IN (SELECT WELL_KEY FROM decline_lines)
