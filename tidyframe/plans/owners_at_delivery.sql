-- Every delivered license record with the owners that the API had last delivered by then.
WITH licenses AS (
  SELECT 'api_pages' AS log, l.*, p.fetched_at
  FROM (@api_license_records@) AS l
  JOIN (SELECT DISTINCT fetch_id, page_offset, fetched_at FROM api_pages) AS p USING (fetch_id, page_offset)
  UNION ALL
  SELECT * FROM (
    WITH api_pages AS (SELECT * FROM api_license_pages)
    SELECT 'api_license_pages' AS log, l.*, p.fetched_at
    FROM (@api_license_records@) AS l
    JOIN (SELECT DISTINCT fetch_id, page_offset, fetched_at FROM api_pages) AS p USING (fetch_id, page_offset))
),
owners AS (
  SELECT DISTINCT fetch_id AS owners_fetch_id, account_number, legal_name, owner_first_name,
         owner_middle_initial, owner_last_name, suffix, legal_entity_owner, title
  FROM (@api_owner_records@) AS o
),
ends AS (
  SELECT fetch_id AS owners_fetch_id, max(p.fetched_at) AS ended
  FROM api_pages AS p JOIN (@api_run_status@) AS r USING (fetch_id)
  WHERE r.complete AND p.endpoint = 'owners' AND p.page_offset <= r.short_at
    AND p.page_offset >= 0 AND p.page_offset % p.page_limit = 0
  GROUP BY fetch_id
),
on_file AS (
  SELECT l.account_number, l.fetched_at,
         max({'ended': e.ended, 'run': o.owners_fetch_id}).run AS owners_fetch_id
  FROM (SELECT DISTINCT account_number, fetched_at FROM licenses) AS l
  JOIN owners AS o USING (account_number) JOIN ends AS e USING (owners_fetch_id)
  WHERE e.ended <= l.fetched_at
  GROUP BY l.account_number, l.fetched_at
)
SELECT l.log, l.fetch_id, l.page_offset, l.record_index,
       l.id, l.license_id, l.account_number, l.site_number, COALESCE(l.legal_name, o.legal_name) AS
       legal_name, l.address, l.city, l.state, l.zip_code, l.ward, l.precinct, l.police_district,
       l.community_area, l.license_code, l.license_description, l.application_type,
       l.license_start_date, l.expiration_date, l.date_issued, l.license_status, l.latitude,
       l.longitude,
       o.owners_fetch_id, o.owner_first_name, o.owner_middle_initial, o.owner_last_name, o.suffix,
       o.legal_entity_owner, o.title
FROM licenses AS l
LEFT JOIN on_file AS f ON f.account_number = l.account_number AND f.fetched_at = l.fetched_at
LEFT JOIN owners AS o ON o.account_number = f.account_number AND o.owners_fetch_id = f.owners_fetch_id
