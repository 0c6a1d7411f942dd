-- One line per paging run with its outcome.
SELECT fetch_id, endpoint, pages, records, first_fetched_at, last_fetched_at, error_status,
       CASE WHEN error_status IS NOT NULL THEN 'failed' WHEN complete THEN 'complete' ELSE 'incomplete' END AS outcome
FROM (@api_run_status@) AS r
