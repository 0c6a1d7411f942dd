-- Per typed license column: present values and those typing turns into NULL.
WITH t AS (@trimmed_licenses@)
SELECT 'application_created_date' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE application_created_date IS NOT NULL AND application_created_date <> '') AS present,
       count(*) FILTER (WHERE application_created_date IS NOT NULL AND application_created_date <> '' AND (CASE WHEN regexp_full_match(application_created_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(application_created_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'application_requirements_complete' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE application_requirements_complete IS NOT NULL AND application_requirements_complete <> '') AS present,
       count(*) FILTER (WHERE application_requirements_complete IS NOT NULL AND application_requirements_complete <> '' AND (CASE WHEN regexp_full_match(application_requirements_complete, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(application_requirements_complete, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'payment_date' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE payment_date IS NOT NULL AND payment_date <> '') AS present,
       count(*) FILTER (WHERE payment_date IS NOT NULL AND payment_date <> '' AND (CASE WHEN regexp_full_match(payment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(payment_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'license_term_start_date' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE license_term_start_date IS NOT NULL AND license_term_start_date <> '') AS present,
       count(*) FILTER (WHERE license_term_start_date IS NOT NULL AND license_term_start_date <> '' AND (CASE WHEN regexp_full_match(license_term_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_term_start_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'license_term_expiration_date' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE license_term_expiration_date IS NOT NULL AND license_term_expiration_date <> '') AS present,
       count(*) FILTER (WHERE license_term_expiration_date IS NOT NULL AND license_term_expiration_date <> '' AND (CASE WHEN regexp_full_match(license_term_expiration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_term_expiration_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'license_approved_for_issuance' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE license_approved_for_issuance IS NOT NULL AND license_approved_for_issuance <> '') AS present,
       count(*) FILTER (WHERE license_approved_for_issuance IS NOT NULL AND license_approved_for_issuance <> '' AND (CASE WHEN regexp_full_match(license_approved_for_issuance, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_approved_for_issuance, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'date_issued' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE date_issued IS NOT NULL AND date_issued <> '') AS present,
       count(*) FILTER (WHERE date_issued IS NOT NULL AND date_issued <> '' AND (CASE WHEN regexp_full_match(date_issued, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_issued, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'license_status_change_date' AS column_name, 'date' AS target_type,
       count(*) FILTER (WHERE license_status_change_date IS NOT NULL AND license_status_change_date <> '') AS present,
       count(*) FILTER (WHERE license_status_change_date IS NOT NULL AND license_status_change_date <> '' AND (CASE WHEN regexp_full_match(license_status_change_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_status_change_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'license_id' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE license_id IS NOT NULL AND license_id <> '') AS present,
       count(*) FILTER (WHERE license_id IS NOT NULL AND license_id <> '' AND (CASE WHEN regexp_full_match(license_id, '[+-]?[0-9]+') THEN try_cast(license_id AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'site_number' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE site_number IS NOT NULL AND site_number <> '') AS present,
       count(*) FILTER (WHERE site_number IS NOT NULL AND site_number <> '' AND (CASE WHEN regexp_full_match(site_number, '[+-]?[0-9]+') THEN try_cast(site_number AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'ward' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE ward IS NOT NULL AND ward <> '') AS present,
       count(*) FILTER (WHERE ward IS NOT NULL AND ward <> '' AND (CASE WHEN regexp_full_match(ward, '[+-]?[0-9]+') THEN try_cast(ward AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'precinct' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE precinct IS NOT NULL AND precinct <> '') AS present,
       count(*) FILTER (WHERE precinct IS NOT NULL AND precinct <> '' AND (CASE WHEN regexp_full_match(precinct, '[+-]?[0-9]+') THEN try_cast(precinct AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'police_district' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE police_district IS NOT NULL AND police_district <> '') AS present,
       count(*) FILTER (WHERE police_district IS NOT NULL AND police_district <> '' AND (CASE WHEN regexp_full_match(police_district, '[+-]?[0-9]+') THEN try_cast(police_district AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'community_area' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE community_area IS NOT NULL AND community_area <> '') AS present,
       count(*) FILTER (WHERE community_area IS NOT NULL AND community_area <> '' AND (CASE WHEN regexp_full_match(community_area, '[+-]?[0-9]+') THEN try_cast(community_area AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'ssa' AS column_name, 'int' AS target_type,
       count(*) FILTER (WHERE ssa IS NOT NULL AND ssa <> '') AS present,
       count(*) FILTER (WHERE ssa IS NOT NULL AND ssa <> '' AND (CASE WHEN regexp_full_match(ssa, '[+-]?[0-9]+') THEN try_cast(ssa AS INTEGER) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'latitude' AS column_name, 'double' AS target_type,
       count(*) FILTER (WHERE latitude IS NOT NULL AND latitude <> '') AS present,
       count(*) FILTER (WHERE latitude IS NOT NULL AND latitude <> '' AND (CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(latitude AS DOUBLE) WHEN regexp_full_match(lower(latitude), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(latitude), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(latitude), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS unparseable
FROM t
UNION ALL
SELECT 'longitude' AS column_name, 'double' AS target_type,
       count(*) FILTER (WHERE longitude IS NOT NULL AND longitude <> '') AS present,
       count(*) FILTER (WHERE longitude IS NOT NULL AND longitude <> '' AND (CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(longitude AS DOUBLE) WHEN regexp_full_match(lower(longitude), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(longitude), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(longitude), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS unparseable
FROM t
