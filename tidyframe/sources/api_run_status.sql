-- Per paging run: page and record counts, time span, first error status, the
-- offset of the first page that is not a full status-200 page, and completeness.
WITH pages AS (SELECT DISTINCT ON (fetch_id, page_offset) * FROM api_pages),
meta AS (
  SELECT fetch_id, endpoint, page_offset, page_limit, http_status, fetched_at,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_array_length(body) END AS records
  FROM pages
),
first_pass AS (
  SELECT fetch_id, min(endpoint) AS endpoint, max(page_limit) AS page_limit, count(*) AS pages,
         coalesce(sum(records), 0)::BIGINT AS records,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
         arg_min(http_status, page_offset) FILTER (WHERE http_status <> 200) AS error_status,
         min(page_offset) FILTER (WHERE NOT coalesce(records >= page_limit, false)
                                  AND page_offset >= 0 AND page_offset % page_limit = 0) AS short_at
  FROM meta GROUP BY fetch_id
),
valid AS (
  SELECT m.fetch_id, count(*) FILTER (WHERE m.records IS NOT NULL AND m.page_offset >= 0
                                      AND m.page_offset % f.page_limit = 0) AS valid_pages
  FROM meta m JOIN first_pass f USING (fetch_id)
  WHERE m.page_offset <= f.short_at
  GROUP BY m.fetch_id
)
SELECT f.*,
       coalesce(f.short_at IS NOT NULL AND f.short_at % f.page_limit = 0
                AND coalesce(v.valid_pages, 0) = f.short_at // f.page_limit + 1, false) AS complete
FROM first_pass f LEFT JOIN valid v USING (fetch_id)
