-- Per license id, its clean row with the latest status change; the other columns,
-- compared in order with NULL lowest, break ties.
SELECT id, license_id, account_number, site_number, legal_name, doing_business_as_name, address, city, state, zip_code, ward, precinct, ward_precinct, police_district, community_area, community_area_name, neighborhood, license_code, license_description, business_activity_id, business_activity, license_number, application_type, application_created_date, application_requirements_complete, payment_date, conditional_approval, license_term_start_date, license_term_expiration_date, license_approved_for_issuance, date_issued, license_status, license_status_change_date, ssa, latitude, longitude, location
FROM (
  SELECT *, row_number() OVER (PARTITION BY license_id ORDER BY license_status_change_date DESC NULLS LAST, id DESC NULLS LAST, account_number DESC NULLS LAST, site_number DESC NULLS LAST, legal_name DESC NULLS LAST, doing_business_as_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, ward DESC NULLS LAST, precinct DESC NULLS LAST, ward_precinct DESC NULLS LAST, police_district DESC NULLS LAST, community_area DESC NULLS LAST, community_area_name DESC NULLS LAST, neighborhood DESC NULLS LAST, license_code DESC NULLS LAST, license_description DESC NULLS LAST, business_activity_id DESC NULLS LAST, business_activity DESC NULLS LAST, license_number DESC NULLS LAST, application_type DESC NULLS LAST, application_created_date DESC NULLS LAST, application_requirements_complete DESC NULLS LAST, payment_date DESC NULLS LAST, conditional_approval DESC NULLS LAST, license_term_start_date DESC NULLS LAST, license_term_expiration_date DESC NULLS LAST, license_approved_for_issuance DESC NULLS LAST, date_issued DESC NULLS LAST, license_status DESC NULLS LAST, ssa DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST) AS pick
  FROM (@clean_licenses@) AS l
) AS ranked
WHERE pick = 1
