-- In-scope wells matching more than one location row.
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
locations AS (
    SELECT b.API AS API_FM, b.HISTOPER AS ORIGINAL_OPERATOR, b.SYMCODE AS PRIMARY_FLUID,
           b.SYMCODE AS WELL_STATUS, b.FMATTD AS POOL_NAME,
           CAST(round(TRY_CAST(trim(b.ELEV_KB_) AS DECIMAL(38,9)), 0) AS DECIMAL(18,0)) AS KB_ELEVATION,
           CAST(round(TRY_CAST(trim(b.TD_) AS DECIMAL(38,9)), 0) AS DECIMAL(18,0)) AS TOTAL_DEPTH_MD,
           CAST(coalesce(try_strptime(b.SPUD_DATE_, '%Y-%m-%d'), try_strptime(b.SPUD_DATE_, '%m/%d/%Y')) AS DATE) AS SPUD_DATE,
           b.Shape.x AS SANDFACE_LONGITUDE, b.Shape.y AS SANDFACE_LATITUDE,
           s.Shape.x AS WELLHEAD_LONGITUDE, s.Shape.y AS WELLHEAD_LATITUDE
    FROM bottom_holes b LEFT JOIN surface_holes s ON s.API = TRY_CAST(b.API AS BIGINT)
    WHERE lower(b.state) LIKE '%ak%'
),
per_api AS (SELECT API_FM, count(*) AS MATCHES FROM locations WHERE API_FM IS NOT NULL GROUP BY 1)
SELECT m.WELL_KEY, m.API_FM, p.MATCHES FROM master m JOIN per_api p ON p.API_FM = m.API_FM WHERE p.MATCHES > 1
