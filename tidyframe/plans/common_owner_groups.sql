-- Accounts reachable from one another over people they have in common.
WITH RECURSIVE held AS (@known_people@),
link AS (
  SELECT DISTINCT a.account_number AS account, b.account_number AS other
  FROM held a JOIN held b USING (first_name, middle_initial, last_name, suffix)
),
account AS (SELECT DISTINCT account_number FROM (@clean_owners@) AS owners WHERE account_number <> ''),
reached AS (
  SELECT account_number, account_number AS other FROM account
  UNION
  SELECT r.account_number, l.other FROM reached r JOIN link l ON r.other = l.account
)
SELECT account_number, min(other) AS group_account, count(*) AS accounts
FROM reached GROUP BY account_number
