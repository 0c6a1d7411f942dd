-- Licenses without an account number that take the only one of their license number, with owners.
WITH typed AS (@typed_licenses@),
holders AS (
  SELECT license_number, min(account_number) AS holder FROM typed WHERE account_number <> '' AND license_number <> ''
  GROUP BY license_number HAVING count(DISTINCT account_number) = 1
),
l AS (
  SELECT typed.* REPLACE (holder AS account_number) FROM typed JOIN holders USING (license_number)
  WHERE coalesce(account_number, '') = '' AND license_id IS NOT NULL
  EXCEPT SELECT * FROM (@clean_licenses@)
),
o AS (@clean_owners@)
SELECT l.account_number, coalesce(l.legal_name, o.legal_name) AS legal_name,
  l.* EXCLUDE (account_number, legal_name), o.* EXCLUDE (account_number, legal_name)
FROM l LEFT JOIN o ON l.account_number = o.account_number
