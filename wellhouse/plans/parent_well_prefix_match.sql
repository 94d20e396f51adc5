-- Readings matched to master wells by their attribute code as prefix.
WITH scope AS (
    SELECT *, substr(WELL_KEY, 1, 12) AS PARENT_KEY, CAST(CASE WHEN TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 > 50 THEN 0 ELSE TRY_CAST(substr(WELL_KEY, 13, 3) AS DECIMAL(10,3)) * 100 END AS INTEGER) AS RNK
    FROM completions WHERE lower(rtrim(AREA_NAME)) IN ('kenai - ken', 'cook inlet offshore - cio')
),
chosen AS (
    SELECT * FROM scope
    QUALIFY row_number() OVER (PARTITION BY PARENT_KEY ORDER BY RNK DESC NULLS LAST,
        AREA_NAME ASC NULLS FIRST, FIELD_NAME ASC NULLS FIRST, WELL_KEY) = 1
),
attrs AS (
    SELECT WELL_KEY,
           CASE WHEN PrimaryFluid = 'NA' THEN NULL ELSE PrimaryFluid END AS PrimaryFluid,
           CASE WHEN ENERTIA_CODE = 'NA' THEN NULL ELSE ENERTIA_CODE END AS ENERTIA_CODE,
           CASE WHEN SubLayer = 'NA' THEN NULL ELSE SubLayer END AS SubLayer,
           CASE WHEN Formation = 'NA' THEN NULL ELSE Formation END AS Formation
    FROM well_attributes
),
attr1 AS (
    SELECT * FROM attrs
    QUALIFY row_number() OVER (PARTITION BY WELL_KEY ORDER BY ENERTIA_CODE ASC NULLS FIRST,
        PrimaryFluid ASC NULLS FIRST, SubLayer ASC NULLS FIRST, Formation ASC NULLS FIRST) = 1
),
master AS (
    SELECT c.PARENT_KEY AS WELL_KEY, substr(replace(c.WELLHEAD_UWI, '-', ''), 1, 12) AS API_FM,
           c.STATE AS PROVINCE_STATE, c.COUNTY_PARRISH, c.AREA_NAME, c.FIELD_NAME, c.WELL_NAME,
           a.PrimaryFluid, a.ENERTIA_CODE, a.SubLayer, a.Formation
    FROM chosen c LEFT JOIN attr1 a ON a.WELL_KEY = c.WELL_KEY
),
m AS (SELECT m.WELL_KEY, count(p.WELL_KEY) AS MATCHED_ROWS, count(DISTINCT p.WELL_KEY) AS MATCHED_KEYS
      FROM master m JOIN completion_production p
        ON m.ENERTIA_CODE IS NOT NULL AND m.ENERTIA_CODE <> '' AND starts_with(p.WELL_KEY, m.ENERTIA_CODE)
      GROUP BY 1)
SELECT master.WELL_KEY, master.ENERTIA_CODE, coalesce(m.MATCHED_ROWS, 0) AS MATCHED_ROWS,
       coalesce(m.MATCHED_KEYS, 0) AS MATCHED_KEYS
FROM master LEFT JOIN m ON m.WELL_KEY = master.WELL_KEY
