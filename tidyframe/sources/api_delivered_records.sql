-- Every record of the pages of complete runs, with its 0-based position in its page.
WITH pages AS (SELECT DISTINCT ON (fetch_id, page_offset) * FROM api_pages),
runs AS (SELECT fetch_id, short_at FROM (@api_run_status@) AS r WHERE complete),
delivered AS (
  SELECT p.fetch_id, p.endpoint, p.page_offset, json_extract(p.body, '$[*]') AS recs
  FROM pages p JOIN runs r USING (fetch_id) WHERE p.page_offset <= r.short_at
    AND p.page_offset >= 0 AND p.page_offset % p.page_limit = 0
)
SELECT fetch_id, endpoint, page_offset,
       CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_index, unnest(recs) AS rec
FROM delivered
