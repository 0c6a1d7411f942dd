-- Per complete run: records delivered and distinct records, compared by keys and values.
WITH canon AS (
  SELECT fetch_id, endpoint, page_offset, record_index,
         list_sort(list_transform(json_keys(rec), lambda k: k || '=' || CAST(json_extract(rec, '$."' || k || '"') AS VARCHAR))) AS c
  FROM (@api_delivered_records@) AS r
)
SELECT fetch_id, min(endpoint) AS endpoint, count(*) AS delivered, count(DISTINCT c) AS distinct_records
FROM canon GROUP BY fetch_id
