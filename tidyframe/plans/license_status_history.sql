-- Per license id, its distinct statuses in change-date order (NULL first), with the
-- date of the next change.
WITH sent AS (
  SELECT DISTINCT license_id, license_status, license_status_change_date
  FROM (@clean_licenses@) AS l
  WHERE license_status IS NOT NULL
), steps AS (
  SELECT * FROM sent
  QUALIFY license_status IS DISTINCT FROM lag(license_status) OVER (
    PARTITION BY license_id ORDER BY license_status_change_date ASC NULLS FIRST, license_status)
)
SELECT license_id,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       license_status,
       license_status_change_date AS status_changed,
       lead(license_status_change_date) OVER w AS next_change
FROM steps
WINDOW w AS (PARTITION BY license_id ORDER BY license_status_change_date ASC NULLS FIRST, license_status)
