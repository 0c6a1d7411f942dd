-- The gate over the validation report: validated, failed checks, datasets checked.
SELECT count(*) FILTER (WHERE NOT passed) = 0 AS validated,
       count(*) FILTER (WHERE NOT passed) AS failed_checks,
       count(DISTINCT dataset) AS datasets
FROM (@validation_report@) AS report
