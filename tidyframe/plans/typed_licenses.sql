-- License rows trimmed of U+0020 padding and typed: dates only in exact MM/DD/YYYY
-- form, ints only as sign and digits, doubles only in decimal, exponent or
-- NaN / inf / Infinity form. Repeated and keyless rows are still present.
WITH trimmed AS (
  SELECT
    trim(id, ' ') AS id,
    trim(license_id, ' ') AS license_id,
    trim(account_number, ' ') AS account_number,
    trim(site_number, ' ') AS site_number,
    trim(legal_name, ' ') AS legal_name,
    trim(doing_business_as_name, ' ') AS doing_business_as_name,
    trim(address, ' ') AS address,
    trim(city, ' ') AS city,
    trim(state, ' ') AS state,
    trim(zip_code, ' ') AS zip_code,
    trim(ward, ' ') AS ward,
    trim(precinct, ' ') AS precinct,
    trim(ward_precinct, ' ') AS ward_precinct,
    trim(police_district, ' ') AS police_district,
    trim(community_area, ' ') AS community_area,
    trim(community_area_name, ' ') AS community_area_name,
    trim(neighborhood, ' ') AS neighborhood,
    trim(license_code, ' ') AS license_code,
    trim(license_description, ' ') AS license_description,
    trim(business_activity_id, ' ') AS business_activity_id,
    trim(business_activity, ' ') AS business_activity,
    trim(license_number, ' ') AS license_number,
    trim(application_type, ' ') AS application_type,
    trim(application_created_date, ' ') AS application_created_date,
    trim(application_requirements_complete, ' ') AS application_requirements_complete,
    trim(payment_date, ' ') AS payment_date,
    trim(conditional_approval, ' ') AS conditional_approval,
    trim(license_term_start_date, ' ') AS license_term_start_date,
    trim(license_term_expiration_date, ' ') AS license_term_expiration_date,
    trim(license_approved_for_issuance, ' ') AS license_approved_for_issuance,
    trim(date_issued, ' ') AS date_issued,
    trim(license_status, ' ') AS license_status,
    trim(license_status_change_date, ' ') AS license_status_change_date,
    trim(ssa, ' ') AS ssa,
    trim(latitude, ' ') AS latitude,
    trim(longitude, ' ') AS longitude,
    trim(location, ' ') AS location
  FROM license_extract
)
SELECT
    id,
    CASE WHEN regexp_full_match(license_id, '[+-]?[0-9]+') THEN try_cast(license_id AS INTEGER) END AS license_id,
    account_number,
    CASE WHEN regexp_full_match(site_number, '[+-]?[0-9]+') THEN try_cast(site_number AS INTEGER) END AS site_number,
    legal_name,
    doing_business_as_name,
    address,
    city,
    state,
    zip_code,
    CASE WHEN regexp_full_match(ward, '[+-]?[0-9]+') THEN try_cast(ward AS INTEGER) END AS ward,
    CASE WHEN regexp_full_match(precinct, '[+-]?[0-9]+') THEN try_cast(precinct AS INTEGER) END AS precinct,
    ward_precinct,
    CASE WHEN regexp_full_match(police_district, '[+-]?[0-9]+') THEN try_cast(police_district AS INTEGER) END AS police_district,
    CASE WHEN regexp_full_match(community_area, '[+-]?[0-9]+') THEN try_cast(community_area AS INTEGER) END AS community_area,
    community_area_name,
    neighborhood,
    license_code,
    license_description,
    business_activity_id,
    business_activity,
    license_number,
    application_type,
    CASE WHEN regexp_full_match(application_created_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(application_created_date, '%m/%d/%Y') AS DATE) END AS application_created_date,
    CASE WHEN regexp_full_match(application_requirements_complete, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(application_requirements_complete, '%m/%d/%Y') AS DATE) END AS application_requirements_complete,
    CASE WHEN regexp_full_match(payment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(payment_date, '%m/%d/%Y') AS DATE) END AS payment_date,
    conditional_approval,
    CASE WHEN regexp_full_match(license_term_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_term_start_date, '%m/%d/%Y') AS DATE) END AS license_term_start_date,
    CASE WHEN regexp_full_match(license_term_expiration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_term_expiration_date, '%m/%d/%Y') AS DATE) END AS license_term_expiration_date,
    CASE WHEN regexp_full_match(license_approved_for_issuance, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_approved_for_issuance, '%m/%d/%Y') AS DATE) END AS license_approved_for_issuance,
    CASE WHEN regexp_full_match(date_issued, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_issued, '%m/%d/%Y') AS DATE) END AS date_issued,
    license_status,
    CASE WHEN regexp_full_match(license_status_change_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(license_status_change_date, '%m/%d/%Y') AS DATE) END AS license_status_change_date,
    CASE WHEN regexp_full_match(ssa, '[+-]?[0-9]+') THEN try_cast(ssa AS INTEGER) END AS ssa,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(latitude AS DOUBLE)
         WHEN regexp_full_match(lower(latitude), '[+-]?nan') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(lower(latitude), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE)
         WHEN regexp_full_match(lower(latitude), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(longitude AS DOUBLE)
         WHEN regexp_full_match(lower(longitude), '[+-]?nan') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(lower(longitude), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE)
         WHEN regexp_full_match(lower(longitude), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS longitude,
    location
FROM trimmed
