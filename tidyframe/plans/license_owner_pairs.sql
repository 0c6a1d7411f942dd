-- The bare license-owner pairing: account, record id, license id, owner name and title.
WITH l AS (@clean_licenses@), o AS (@clean_owners@)
SELECT l.account_number, l.id, l.license_id, o.full_name, o.title
FROM l LEFT JOIN o ON l.account_number = o.account_number
