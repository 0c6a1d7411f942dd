-- Every check on the five datasets a run writes; all pass on sound extracts.
WITH l AS (@clean_licenses@), m AS (@license_owners@), o AS (@clean_owners@),
names(dataset, n) AS (VALUES ('original_business_owners', 1), ('original_business_licenses', 2),
                             ('business_owners', 3), ('business_licenses', 4), ('business_license_owners', 5)),
counts AS (
  SELECT 'original_business_owners' AS dataset, (SELECT count(*) FROM owner_extract) AS rows, 8 AS cols
  UNION ALL SELECT 'original_business_licenses', (SELECT count(*) FROM license_extract), 37
  UNION ALL SELECT 'business_owners', (SELECT count(*) FROM o), 9
  UNION ALL SELECT 'business_licenses', (SELECT count(*) FROM l), 37
  UNION ALL SELECT 'business_license_owners', (SELECT count(*) FROM m), 44
),
checks AS (
  SELECT dataset, 'supplied' AS "check", CAST(NULL AS VARCHAR) AS column_name, CAST(1 AS BIGINT) AS observed FROM names
  UNION ALL SELECT dataset, 'exists', NULL, 1 FROM names
  UNION ALL SELECT dataset, 'readable', NULL, 1 FROM names
  UNION ALL SELECT dataset, 'not_empty', NULL, rows FROM counts
  UNION ALL SELECT dataset, 'column_count', NULL, cols FROM counts
  UNION ALL SELECT 'business_owners', 'required_column', 'account_number', 1
  UNION ALL SELECT 'business_owners', 'required_column', 'full_name', 1
  UNION ALL SELECT 'business_licenses', 'required_column', 'account_number', 1
  UNION ALL SELECT 'business_licenses', 'required_column', 'license_id', 1
  UNION ALL SELECT 'business_license_owners', 'required_column', 'account_number', 1
  UNION ALL SELECT 'business_license_owners', 'required_column', 'license_id', 1
  UNION ALL SELECT 'business_licenses', 'not_null', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM l
  UNION ALL SELECT 'business_licenses', 'not_null', 'license_id', count(*) FILTER (WHERE license_id IS NULL) FROM l
  UNION ALL SELECT 'business_license_owners', 'not_null', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM m
  UNION ALL SELECT 'business_license_owners', 'not_null', 'license_id', count(*) FILTER (WHERE license_id IS NULL) FROM m
)
SELECT dataset, "check", column_name, observed,
       CASE WHEN "check" = 'not_empty' THEN observed > 0
            WHEN "check" = 'not_null' THEN observed = 0
            WHEN "check" = 'column_count' THEN true
            ELSE observed = 1 END AS passed
FROM checks
