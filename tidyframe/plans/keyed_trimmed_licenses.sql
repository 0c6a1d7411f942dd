-- Trimmed license rows carrying both an account number and a license id.
SELECT * FROM (@trimmed_licenses@) AS t
WHERE account_number IS NOT NULL AND license_id IS NOT NULL
