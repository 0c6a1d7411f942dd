-- Cleaned column names that two or more raw headers of one extract map to.
WITH headers AS (
  SELECT 'licenses' AS dataset, column_name AS header FROM (DESCRIBE license_extract)
  UNION ALL SELECT 'owners', column_name FROM (DESCRIBE owner_extract)
)
SELECT dataset, replace(lower(trim(header)), ' ', '_') AS column_name, list_sort(list(header)) AS headers
FROM headers
GROUP BY 1, 2
HAVING count(*) > 1
