-- Rows that each source holds for each well.
WITH file_lines AS (
    SELECT file_name, unnest(string_split(content, chr(10))) AS L,
           unnest(range(1, len(string_split(content, chr(10))) + 1)) AS LINE_NO
    FROM forecast_exports
),
placed AS (
    SELECT regexp_replace(L, '\r$', '') AS LINE, LINE_NO, file_name FROM file_lines
),
carried AS (
    SELECT LINE,
        last_value(CASE WHEN regexp_full_match(LINE, '[0-9]{12}') THEN LINE END IGNORE NULLS) OVER w AS API,
        max(CASE WHEN regexp_full_match(LINE, '[0-9]{12}') THEN LINE_NO END) OVER w AS API_AT,
        max(CASE WHEN regexp_matches(LINE, '^ [^\s]') THEN LINE_NO END) OVER w AS SECTION_AT
    FROM placed
    WINDOW w AS (PARTITION BY file_name ORDER BY LINE_NO ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
named AS (
    SELECT 'COMPLETIONS' AS SOURCE, WELL_KEY AS ID FROM completions
    UNION ALL SELECT 'PRODUCTION', WELL_KEY FROM completion_production
    UNION ALL SELECT 'ATTRIBUTES', WELL_KEY FROM well_attributes
    UNION ALL SELECT 'BOTTOM_HOLES', API FROM bottom_holes
    UNION ALL SELECT 'SURFACE_HOLES', CASE WHEN API < 1000000000000 THEN lpad(CAST(API AS VARCHAR), 12, '0') ELSE CAST(API AS VARCHAR) END FROM surface_holes
    UNION ALL SELECT 'PROPERTIES', ENERTIA_CODE FROM econ_properties
    UNION ALL SELECT 'FORECAST_LINES', API FROM carried WHERE regexp_matches(LINE, '^  [^\s]') AND SECTION_AT > API_AT
    UNION ALL SELECT 'SURVEYS', api FROM survey_payloads
    UNION ALL SELECT 'CONFIG_REQUESTS', WELL_KEY FROM config_requests
    UNION ALL SELECT 'CONFIGS', WELL_KEY FROM config_registry
),
counted AS (
    SELECT substr(trim(ID), 1, 12) AS WELL_KEY, SOURCE, count(*) AS N FROM named
    WHERE regexp_full_match(substr(trim(ID), 1, 12), '[0-9]{12}') GROUP BY ALL
)
SELECT WELL_KEY,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'COMPLETIONS'), 0) AS BIGINT) AS COMPLETIONS,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'PRODUCTION'), 0) AS BIGINT) AS PRODUCTION,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'ATTRIBUTES'), 0) AS BIGINT) AS ATTRIBUTES,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'BOTTOM_HOLES'), 0) AS BIGINT) AS BOTTOM_HOLES,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'SURFACE_HOLES'), 0) AS BIGINT) AS SURFACE_HOLES,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'PROPERTIES'), 0) AS BIGINT) AS PROPERTIES,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'FORECAST_LINES'), 0) AS BIGINT) AS FORECAST_LINES,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'SURVEYS'), 0) AS BIGINT) AS SURVEYS,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'CONFIG_REQUESTS'), 0) AS BIGINT) AS CONFIG_REQUESTS,
    CAST(coalesce(sum(N) FILTER (SOURCE = 'CONFIGS'), 0) AS BIGINT) AS CONFIGS,
    CAST(count(*) AS INTEGER) AS SOURCES
FROM counted GROUP BY WELL_KEY
