-- Typed tokens of every decline line's expression.
WITH x AS (SELECT *, string_split_regex(trim(EXPRESSION), ' +') AS t FROM decline_lines)
SELECT WELL_KEY, QUALIFIER, SEQUENCE, KEYWORD, EXPRESSION,
       CASE WHEN KEYWORD = 'CUMS' THEN TRY_CAST(t[1] AS DOUBLE) END AS CUM_1,
       CASE WHEN KEYWORD = 'CUMS' THEN TRY_CAST(t[2] AS DOUBLE) END AS CUM_2,
       CASE WHEN KEYWORD = 'START' THEN CAST(try_strptime(t[1], '%m/%Y') AS DATE) END AS START_MONTH,
       CASE WHEN KEYWORD IN ('GAS', '"') THEN TRY_CAST(t[1] AS DOUBLE) END AS RATE_START,
       CASE WHEN KEYWORD IN ('GAS', '"') AND t[2] <> 'X' THEN TRY_CAST(t[2] AS DOUBLE) END AS RATE_END,
       CASE WHEN KEYWORD IN ('GAS', '"') THEN t[3] END AS RATE_UNIT,
       CASE WHEN KEYWORD IN ('GAS', '"') THEN TRY_CAST(t[4] AS DOUBLE) END AS DURATION,
       CASE WHEN KEYWORD IN ('GAS', '"') THEN t[5] END AS DURATION_UNIT,
       CASE WHEN KEYWORD IN ('GAS', '"') AND starts_with(t[6], 'B/') THEN TRY_CAST(substr(t[6], 3) AS DOUBLE) END AS B_EXPONENT,
       CASE WHEN KEYWORD IN ('GAS', '"') THEN TRY_CAST(t[7] AS DOUBLE) END AS DECLINE_PCT
FROM x
