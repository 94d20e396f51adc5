-- Parent key, rank, API number and request id of every completion.
SELECT WELL_KEY, substr(WELL_KEY, 1, 12) AS PARENT_KEY, CAST(CASE WHEN TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 > 50 THEN 0 ELSE TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 END AS INTEGER) AS COMPLETION_RANK,
       substr(replace(WELLHEAD_UWI, '-', ''), 1, 12) AS API_FM,
       substr(replace(WELLHEAD_UWI, '-', ''), 1, 12) || '00' AS API14,
       coalesce(regexp_full_match(substr(replace(WELLHEAD_UWI, '-', ''), 1, 12) || '00', '[0-9]+'), false) AS API14_VALID
FROM completions
