-- License rows dropped for a NULL account number or an unusable license id.
SELECT id, account_number, license_id AS license_text,
       concat_ws(',', CASE WHEN account_number IS NULL THEN 'no_account' END,
                      CASE WHEN (CASE WHEN regexp_full_match(license_id, '[+-]?[0-9]+') THEN try_cast(license_id AS INTEGER) END) IS NULL THEN 'bad_license_id' END) AS reason
FROM (@trimmed_licenses@) AS t
WHERE account_number IS NULL OR (CASE WHEN regexp_full_match(license_id, '[+-]?[0-9]+') THEN try_cast(license_id AS INTEGER) END) IS NULL
