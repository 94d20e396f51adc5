-- Per well and scenario: forecast present, gas segment, start month.
WITH imported AS (
    SELECT substr(p.ENERTIA_CODE, 1, 12) AS WELL_KEY, l.SECTION, l.SEQUENCE, l.QUALIFIER, l.KEYWORD, l.EXPRESSION
    FROM decline_lines l JOIN econ_properties p ON p.propnum = l.WELL_KEY
    WHERE lower(rtrim(p.AREA)) IN ('ken', 'cio') AND lower(rtrim(p.RSV_CAT)) = '1pdp'
      AND lower(rtrim(l.QUALIFIER)) IN ('plan23', 'ns0118', 'ns0119', 'ns0120', 'ns0121', 'ns0122', 'ns0718', 'ns0719', 'ns0720', 'ns0721', 'ns0722')
)
SELECT WELL_KEY, upper(rtrim(QUALIFIER)) AS SCENARIO, count(*) AS LINES,
       coalesce(bool_or(KEYWORD = 'GAS'), false) AS HAS_GAS,
       min(CASE WHEN KEYWORD = 'START' THEN CAST(try_strptime(string_split_regex(trim(EXPRESSION), ' +')[1], '%m/%Y') AS DATE) END) AS START_MONTH
FROM imported GROUP BY 1, 2
