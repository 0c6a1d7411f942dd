-- The twenty accounts with the most merged rows.
SELECT CAST(row_number() OVER (ORDER BY merged_rows DESC, account_number ASC) AS INTEGER) AS rank,
       account_number, license_rows, owner_rows, merged_rows
FROM (@merged_fanout_by_account@) AS f
ORDER BY merged_rows DESC, account_number ASC
LIMIT 20
