-- Licenses of people who had one revoked under another account before the term began.
WITH held AS (
  SELECT first_name, middle_initial, last_name, p.suffix, l.*
  FROM (@known_people@) AS p JOIN (@clean_licenses@) AS l USING (account_number)
),
lost AS (
  SELECT DISTINCT first_name, middle_initial, last_name, suffix, account_number AS revoked_account, license_status_change_date AS revoked_on
  FROM held WHERE license_status = 'REV' AND license_status_change_date IS NOT NULL
)
SELECT first_name, middle_initial, last_name, suffix, account_number, license_id, license_term_start_date, revoked_account, revoked_on
FROM (SELECT DISTINCT first_name, middle_initial, last_name, suffix, account_number, license_id, license_term_start_date FROM held) AS h
JOIN lost USING (first_name, middle_initial, last_name, suffix)
WHERE revoked_account <> account_number AND revoked_on < license_term_start_date
QUALIFY row_number() OVER (
  PARTITION BY first_name, middle_initial, last_name, suffix, account_number, license_id, license_term_start_date
  ORDER BY revoked_on DESC, revoked_account) = 1
