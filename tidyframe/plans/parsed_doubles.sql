-- Trimmed license rows with only the doubles columns typed.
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
    ssa,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(latitude AS DOUBLE) WHEN regexp_full_match(lower(latitude), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(latitude), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(latitude), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(longitude AS DOUBLE) WHEN regexp_full_match(lower(longitude), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(longitude), '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(longitude), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS longitude,
    location
FROM (@trimmed_licenses@) AS t
