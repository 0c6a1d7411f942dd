-- Rows per extract at each cleaning stage.
SELECT 'owners' AS dataset, 'raw' AS stage, (SELECT count(*) FROM owner_extract) AS rows
UNION ALL SELECT 'owners', 'clean', (SELECT count(*) FROM (@clean_owners@))
UNION ALL SELECT 'licenses', 'raw', (SELECT count(*) FROM license_extract)
UNION ALL SELECT 'licenses', 'keyed', (SELECT count(*) FROM (@typed_licenses@) WHERE account_number IS NOT NULL AND license_id IS NOT NULL)
UNION ALL SELECT 'licenses', 'clean', (SELECT count(*) FROM (@clean_licenses@))
