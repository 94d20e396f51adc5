-- Storage completions reported under their own area.
SELECT WELL_KEY, FIELD_NAME,
       CASE WHEN contains(FIELD_NAME, 'Storage') THEN 'Kenai Gas Storage' ELSE AREA_NAME END AS AREA_NAME
FROM completions
