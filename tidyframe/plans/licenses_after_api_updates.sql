-- The clean licenses after the last delivered record of each id was applied to them.
WITH api_pages AS (SELECT * FROM api_license_pages),
records AS (
  SELECT d.*, p.fetched_at, trim(json_extract_string(d.rec, '$.id'), ' ') AS id
  FROM (@api_delivered_records@) AS d
  JOIN (SELECT DISTINCT fetch_id, page_offset, fetched_at FROM api_pages) AS p USING (fetch_id, page_offset)
  WHERE d.endpoint = 'licenses'
),
latest AS (
  SELECT id,
         trim(json_extract_string(rec, '$.account_number'), ' ') AS account_number,
         trim(json_extract_string(rec, '$.legal_name'), ' ') AS legal_name,
         trim(json_extract_string(rec, '$.address'), ' ') AS address,
         trim(json_extract_string(rec, '$.city'), ' ') AS city,
         trim(json_extract_string(rec, '$.state'), ' ') AS state,
         trim(json_extract_string(rec, '$.zip_code'), ' ') AS zip_code,
         trim(json_extract_string(rec, '$.license_code'), ' ') AS license_code,
         trim(json_extract_string(rec, '$.license_description'), ' ') AS license_description,
         trim(json_extract_string(rec, '$.application_type'), ' ') AS application_type,
         trim(json_extract_string(rec, '$.license_status'), ' ') AS license_status,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.license_id'), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.license_id'), ' ') AS INTEGER) END AS license_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.site_number'), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.site_number'), ' ') AS INTEGER) END AS site_number,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.ward'), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.ward'), ' ') AS INTEGER) END AS ward,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.precinct'), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.precinct'), ' ') AS INTEGER) END AS precinct,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.police_district'), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.police_district'), ' ') AS INTEGER) END AS police_district,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.community_area'), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.community_area'), ' ') AS INTEGER) END AS community_area,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.license_start_date'), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00[.]000')
              THEN TRY_CAST(trim(json_extract_string(rec, '$.license_start_date'), ' ')[1:10] AS DATE) END AS license_term_start_date,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.expiration_date'), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00[.]000')
              THEN TRY_CAST(trim(json_extract_string(rec, '$.expiration_date'), ' ')[1:10] AS DATE) END AS license_term_expiration_date,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.date_issued'), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00[.]000')
              THEN TRY_CAST(trim(json_extract_string(rec, '$.date_issued'), ' ')[1:10] AS DATE) END AS date_issued,
         CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.license_status_change_date'), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00[.]000')
              THEN TRY_CAST(trim(json_extract_string(rec, '$.license_status_change_date'), ' ')[1:10] AS DATE) END AS license_status_change_date,
         TRY_CAST(trim(json_extract_string(rec, '$.latitude'), ' ') AS DOUBLE) AS latitude,
         TRY_CAST(trim(json_extract_string(rec, '$.longitude'), ' ') AS DOUBLE) AS longitude
  FROM records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, page_offset DESC, record_index DESC) = 1
)
SELECT DISTINCT
       COALESCE(l.id, s.id) AS id,
       COALESCE(l.license_id, s.license_id) AS license_id,
       COALESCE(l.account_number, s.account_number) AS account_number,
       COALESCE(l.site_number, s.site_number) AS site_number,
       COALESCE(l.legal_name, s.legal_name) AS legal_name,
       s.doing_business_as_name,
       COALESCE(l.address, s.address) AS address,
       COALESCE(l.city, s.city) AS city,
       COALESCE(l.state, s.state) AS state,
       COALESCE(l.zip_code, s.zip_code) AS zip_code,
       COALESCE(l.ward, s.ward) AS ward,
       COALESCE(l.precinct, s.precinct) AS precinct,
       s.ward_precinct,
       COALESCE(l.police_district, s.police_district) AS police_district,
       COALESCE(l.community_area, s.community_area) AS community_area,
       s.community_area_name,
       s.neighborhood,
       COALESCE(l.license_code, s.license_code) AS license_code,
       COALESCE(l.license_description, s.license_description) AS license_description,
       s.business_activity_id,
       s.business_activity,
       s.license_number,
       COALESCE(l.application_type, s.application_type) AS application_type,
       s.application_created_date,
       s.application_requirements_complete,
       s.payment_date,
       s.conditional_approval,
       COALESCE(l.license_term_start_date, s.license_term_start_date) AS license_term_start_date,
       COALESCE(l.license_term_expiration_date, s.license_term_expiration_date) AS license_term_expiration_date,
       s.license_approved_for_issuance,
       COALESCE(l.date_issued, s.date_issued) AS date_issued,
       COALESCE(l.license_status, s.license_status) AS license_status,
       COALESCE(l.license_status_change_date, s.license_status_change_date) AS license_status_change_date,
       s.ssa,
       COALESCE(l.latitude, s.latitude) AS latitude,
       COALESCE(l.longitude, s.longitude) AS longitude,
       s.location
FROM (@clean_licenses@) AS s FULL JOIN latest AS l ON s.id = l.id
WHERE s.license_id IS NOT NULL OR (l.account_number IS NOT NULL AND l.license_id IS NOT NULL)
