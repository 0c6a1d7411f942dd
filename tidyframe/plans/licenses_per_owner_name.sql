-- Per owner display name in the merge: distinct license ids and accounts.
SELECT full_name, count(DISTINCT license_id) AS licenses, count(DISTINCT account_number) AS accounts
FROM (@license_owners@) AS m
WHERE full_name IS NOT NULL AND full_name <> ''
GROUP BY full_name
