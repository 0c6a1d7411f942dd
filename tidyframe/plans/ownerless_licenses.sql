-- Clean license rows whose account has no clean owner row.
SELECT * FROM (@clean_licenses@) AS l
WHERE NOT EXISTS (SELECT 1 FROM (@clean_owners@) AS o WHERE o.account_number = l.account_number)
