-- Entry lines of the forecast export files, cut by column.
WITH raw AS (
    SELECT file_name AS FILE_NAME, unnest(string_split(content, chr(10))) AS L,
           unnest(range(1, len(string_split(content, chr(10))) + 1)) AS LINE_NO
    FROM forecast_exports
),
lines AS (
    SELECT FILE_NAME, CAST(LINE_NO AS INTEGER) AS LINE_NO, regexp_replace(L, '\r$', '') AS LINE FROM raw
),
kinds AS (
    SELECT *, CASE WHEN regexp_full_match(LINE, '\s*') THEN 'blank'
                   WHEN regexp_full_match(LINE, '[0-9]{12}') THEN 'api'
                   WHEN regexp_matches(LINE, '^ [^\s]') THEN 'section'
                   WHEN regexp_matches(LINE, '^  [^\s]') THEN 'entry'
                   ELSE 'layout' END AS KIND
    FROM lines
),
carried AS (
    SELECT *,
        last_value(CASE WHEN KIND = 'api' THEN LINE_NO END IGNORE NULLS) OVER w AS API_AT,
        last_value(CASE WHEN KIND = 'api' THEN LINE END IGNORE NULLS) OVER w AS API,
        last_value(CASE WHEN KIND = 'section' THEN LINE_NO END IGNORE NULLS) OVER w AS SEC_AT,
        last_value(CASE WHEN KIND = 'section' THEN trim(LINE) END IGNORE NULLS) OVER w AS SEC
    FROM kinds
    WINDOW w AS (PARTITION BY FILE_NAME ORDER BY LINE_NO ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ctx AS (
    SELECT *, CASE WHEN SEC_AT IS NOT NULL AND (API_AT IS NULL OR SEC_AT > API_AT) THEN SEC END AS SECTION FROM carried
)
SELECT FILE_NAME, LINE_NO, API, SECTION,
       CAST(row_number() OVER (PARTITION BY FILE_NAME, API_AT, SEC_AT ORDER BY LINE_NO) AS INTEGER) AS SEQUENCE,
       nullif(trim(substr(LINE, 3, 10)), '') AS KEYWORD,
       nullif(trim(substr(LINE, 13, 70)), '') AS EXPRESSION,
       nullif(trim(substr(LINE, 83)), '') AS QUALIFIER
FROM ctx WHERE KIND = 'entry' AND API IS NOT NULL AND SECTION IS NOT NULL
