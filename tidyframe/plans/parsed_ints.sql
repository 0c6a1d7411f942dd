-- Trimmed license rows with only the ints columns typed.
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
    application_created_date,
    application_requirements_complete,
    payment_date,
    conditional_approval,
    license_term_start_date,
    license_term_expiration_date,
    license_approved_for_issuance,
    date_issued,
    license_status,
    license_status_change_date,
    CASE WHEN regexp_full_match(ssa, '[+-]?[0-9]+') THEN try_cast(ssa AS INTEGER) END AS ssa,
    latitude,
    longitude,
    location
FROM (@trimmed_licenses@) AS t
