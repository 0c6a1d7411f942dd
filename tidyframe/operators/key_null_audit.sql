-- NULL counts in the key columns of the clean and merged license data, the raw
-- licenses and the clean owners.
SELECT dataset, "check", column_name, observed, observed = 0 AS passed FROM (
WITH l AS (@clean_licenses@), m AS (@license_owners@), o AS (@clean_owners@)
SELECT 'business_licenses' AS dataset, 'not_null' AS "check", 'account_number' AS column_name, count(*) FILTER (WHERE account_number IS NULL) AS observed FROM l
UNION ALL SELECT 'business_licenses', 'not_null', 'license_id', count(*) FILTER (WHERE license_id IS NULL) FROM l
UNION ALL SELECT 'business_license_owners', 'not_null', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM m
UNION ALL SELECT 'business_license_owners', 'not_null', 'license_id', count(*) FILTER (WHERE license_id IS NULL) FROM m
UNION ALL SELECT 'original_business_licenses', 'not_null', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM license_extract
UNION ALL SELECT 'original_business_licenses', 'not_null', 'license_id', count(*) FILTER (WHERE license_id IS NULL) FROM license_extract
UNION ALL SELECT 'business_owners', 'not_null', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM o
) AS audit
