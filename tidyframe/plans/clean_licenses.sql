-- Clean licenses: typed rows carrying both keys, each distinct row once.
SELECT DISTINCT *
FROM (@typed_licenses@) AS typed
WHERE account_number IS NOT NULL AND license_id IS NOT NULL
