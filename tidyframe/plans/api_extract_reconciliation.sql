-- Distinct license ids delivered by complete API runs against those of the clean extract.
WITH api AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(license_id, '[+-]?[0-9]+') THEN try_cast(license_id AS INTEGER) END AS license_id
  FROM (@api_license_records@) AS r
),
api_ids AS (SELECT license_id FROM api WHERE license_id IS NOT NULL),
extract_ids AS (SELECT DISTINCT license_id FROM (@clean_licenses@) AS l)
SELECT
  (SELECT count(*) FROM api_ids) AS api_license_ids,
  (SELECT count(*) FROM extract_ids) AS extract_license_ids,
  (SELECT count(*) FROM api_ids WHERE license_id IN (SELECT license_id FROM extract_ids)) AS in_both,
  (SELECT count(*) FROM api_ids WHERE license_id NOT IN (SELECT license_id FROM extract_ids)) AS only_in_api,
  (SELECT count(*) FROM extract_ids WHERE license_id NOT IN (SELECT license_id FROM api_ids)) AS only_in_extract
