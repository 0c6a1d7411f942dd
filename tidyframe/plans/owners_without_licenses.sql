-- Clean owner rows whose account is NULL or holds no clean license row.
SELECT * FROM (@clean_owners@) AS o
WHERE NOT EXISTS (SELECT 1 FROM (@clean_licenses@) AS l WHERE l.account_number = o.account_number)
