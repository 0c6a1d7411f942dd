-- License ids on two or more clean license rows.
SELECT license_id, count(*) AS rows, count(DISTINCT id) AS ids
FROM (@clean_licenses@) AS l
GROUP BY license_id
HAVING count(*) >= 2
