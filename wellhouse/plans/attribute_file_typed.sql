-- The attribute file with the NA marker as null.
SELECT CASE WHEN WELL_KEY = 'NA' THEN NULL ELSE WELL_KEY END AS WELL_KEY,
       CASE WHEN PrimaryFluid = 'NA' THEN NULL ELSE PrimaryFluid END AS PrimaryFluid,
       CASE WHEN ENERTIA_CODE = 'NA' THEN NULL ELSE ENERTIA_CODE END AS ENERTIA_CODE,
       CASE WHEN SubLayer = 'NA' THEN NULL ELSE SubLayer END AS SubLayer,
       CASE WHEN Formation = 'NA' THEN NULL ELSE Formation END AS Formation
FROM well_attributes
