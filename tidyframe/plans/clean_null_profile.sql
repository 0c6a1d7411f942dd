-- NULLs per column of the clean owners and clean licenses.
WITH clean_owners AS (@clean_owners@), clean_licenses AS (@clean_licenses@)
SELECT 'business_owners' AS dataset, 'account_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE account_number IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'legal_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE legal_name IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'owner_first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE owner_first_name IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'owner_middle_initial' AS column_name, count(*) AS rows, count(*) FILTER (WHERE owner_middle_initial IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'owner_last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE owner_last_name IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'suffix' AS column_name, count(*) AS rows, count(*) FILTER (WHERE suffix IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'legal_entity_owner' AS column_name, count(*) AS rows, count(*) FILTER (WHERE legal_entity_owner IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_owners' AS dataset, 'full_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE full_name IS NULL) AS nulls FROM clean_owners
UNION ALL
SELECT 'business_licenses' AS dataset, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_id IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'account_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE account_number IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'site_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE site_number IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'legal_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE legal_name IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'doing_business_as_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE doing_business_as_name IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'zip_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zip_code IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'ward' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ward IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'precinct' AS column_name, count(*) AS rows, count(*) FILTER (WHERE precinct IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'ward_precinct' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ward_precinct IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'police_district' AS column_name, count(*) AS rows, count(*) FILTER (WHERE police_district IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'community_area' AS column_name, count(*) AS rows, count(*) FILTER (WHERE community_area IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'community_area_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE community_area_name IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'neighborhood' AS column_name, count(*) AS rows, count(*) FILTER (WHERE neighborhood IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_code IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_description IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'business_activity_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE business_activity_id IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'business_activity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE business_activity IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_number IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'application_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE application_type IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'application_created_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE application_created_date IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'application_requirements_complete' AS column_name, count(*) AS rows, count(*) FILTER (WHERE application_requirements_complete IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'payment_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_date IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'conditional_approval' AS column_name, count(*) AS rows, count(*) FILTER (WHERE conditional_approval IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_term_start_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_term_start_date IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_term_expiration_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_term_expiration_date IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_approved_for_issuance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_approved_for_issuance IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'date_issued' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_issued IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_status IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'license_status_change_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE license_status_change_date IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'ssa' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ssa IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL) AS nulls FROM clean_licenses
UNION ALL
SELECT 'business_licenses' AS dataset, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS nulls FROM clean_licenses
