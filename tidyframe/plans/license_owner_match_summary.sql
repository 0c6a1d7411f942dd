-- Match counts between clean license rows and clean owner rows.
WITH l AS (@clean_licenses@), o AS (@clean_owners@), m AS (@license_owners@)
SELECT
  (SELECT count(*) FROM l) AS license_rows,
  (SELECT count(DISTINCT license_id) FROM l) AS license_ids,
  (SELECT count(*) FROM m) AS merged_rows,
  (SELECT count(DISTINCT license_id) FROM m) AS merged_license_ids,
  (SELECT count(*) FROM l WHERE account_number IN (SELECT account_number FROM o WHERE account_number IS NOT NULL)) AS matched_license_rows,
  (SELECT count(*) FROM l WHERE account_number NOT IN (SELECT account_number FROM o WHERE account_number IS NOT NULL)) AS unmatched_license_rows,
  (SELECT count(*) FROM o) AS owner_rows,
  (SELECT count(*) FROM o WHERE account_number IS NULL OR account_number NOT IN (SELECT account_number FROM l)) AS unmatched_owner_rows
