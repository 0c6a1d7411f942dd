-- Per license account: license rows, owner rows and merged rows.
WITH l AS (SELECT account_number, count(*) AS license_rows FROM (@clean_licenses@) GROUP BY 1),
     o AS (SELECT account_number, count(*) AS owner_rows FROM (@clean_owners@) WHERE account_number IS NOT NULL GROUP BY 1)
SELECT l.account_number,
       l.license_rows,
       coalesce(o.owner_rows, 0) AS owner_rows,
       l.license_rows * greatest(1, coalesce(o.owner_rows, 0)) AS merged_rows
FROM l LEFT JOIN o ON l.account_number = o.account_number
