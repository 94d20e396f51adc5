-- Alaska well locations with typed values.
WITH locations AS (
    SELECT b.API AS API_FM, b.HISTOPER AS ORIGINAL_OPERATOR, b.SYMCODE AS PRIMARY_FLUID,
           b.SYMCODE AS WELL_STATUS, b.FMATTD AS POOL_NAME,
           CAST(round(TRY_CAST(trim(b.ELEV_KB_) AS DECIMAL(38,9)), 0) AS DECIMAL(18,0)) AS KB_ELEVATION,
           CAST(round(TRY_CAST(trim(b.TD_) AS DECIMAL(38,9)), 0) AS DECIMAL(18,0)) AS TOTAL_DEPTH_MD,
           CAST(coalesce(try_strptime(b.SPUD_DATE_, '%Y-%m-%d'), try_strptime(b.SPUD_DATE_, '%m/%d/%Y')) AS DATE) AS SPUD_DATE,
           b.Shape.x AS SANDFACE_LONGITUDE, b.Shape.y AS SANDFACE_LATITUDE,
           s.Shape.x AS WELLHEAD_LONGITUDE, s.Shape.y AS WELLHEAD_LATITUDE
    FROM bottom_holes b LEFT JOIN surface_holes s ON s.API = TRY_CAST(b.API AS BIGINT)
    WHERE lower(b.state) LIKE '%ak%'
)
SELECT * FROM locations
