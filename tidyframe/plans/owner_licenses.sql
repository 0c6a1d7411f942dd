-- Each clean owner row with each clean license row of its account, legal_name
-- filled from the license only where the owner's is NULL.
WITH l AS (@clean_licenses@), o AS (@clean_owners@)
SELECT
    o.account_number,
    coalesce(o.legal_name, l.legal_name) AS legal_name,
    o.owner_first_name,
    o.owner_middle_initial,
    o.owner_last_name,
    o.suffix,
    o.legal_entity_owner,
    o.title,
    o.full_name,
    l.id,
    l.license_id,
    l.site_number,
    l.doing_business_as_name,
    l.address,
    l.city,
    l.state,
    l.zip_code,
    l.ward,
    l.precinct,
    l.ward_precinct,
    l.police_district,
    l.community_area,
    l.community_area_name,
    l.neighborhood,
    l.license_code,
    l.license_description,
    l.business_activity_id,
    l.business_activity,
    l.license_number,
    l.application_type,
    l.application_created_date,
    l.application_requirements_complete,
    l.payment_date,
    l.conditional_approval,
    l.license_term_start_date,
    l.license_term_expiration_date,
    l.license_approved_for_issuance,
    l.date_issued,
    l.license_status,
    l.license_status_change_date,
    l.ssa,
    l.latitude,
    l.longitude,
    l.location
FROM o LEFT JOIN l ON o.account_number = l.account_number
