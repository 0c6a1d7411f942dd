-- Trimmed license rows with only the dates columns typed.
SELECT
    id,
    license_id,
    account_number,
    site_number,
    legal_name,
    doing_business_as_name,
    address,
    city,
    state,
    zip_code,
    ward,
    precinct,
    ward_precinct,
    police_district,
    community_area,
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
    ssa,
    latitude,
    longitude,
    location
FROM (@trimmed_licenses@) AS t
