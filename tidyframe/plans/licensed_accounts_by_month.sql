-- Licenses and accounts whose terms cover the first day of each month, by community area.
WITH covered AS (
  SELECT community_area, license_id, account_number, license_term_start_date AS first,
    unnest(generate_series(date_trunc('month', license_term_start_date), license_term_expiration_date, INTERVAL 1 MONTH)) AS month
  FROM (@license_terms@) AS terms
)
SELECT CAST(month AS DATE) AS month, community_area, count(DISTINCT license_id) AS licenses, count(DISTINCT account_number) AS accounts
FROM covered WHERE month >= first GROUP BY ALL
