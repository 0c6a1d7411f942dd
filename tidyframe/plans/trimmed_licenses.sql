-- License rows with every text value trimmed of U+0020 padding.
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
