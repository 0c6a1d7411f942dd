-- One row per non-null field of every delivered record; nested keys as parent.child.
WITH top AS (
  SELECT fetch_id, endpoint, page_offset, record_index, k AS key,
         json_extract(rec, '$."' || k || '"') AS v
  FROM (SELECT *, unnest(json_keys(rec)) AS k FROM (@api_delivered_records@) AS r) AS t
),
leaves AS (
  SELECT fetch_id, endpoint, page_offset, record_index, key AS field, v FROM top WHERE json_type(v) <> 'OBJECT'
  UNION ALL
  SELECT fetch_id, endpoint, page_offset, record_index, key || '.' || c AS field, json_extract(v, '$."' || c || '"') AS v
  FROM (SELECT *, unnest(json_keys(v)) AS c FROM top WHERE json_type(v) = 'OBJECT') AS n
)
SELECT fetch_id, endpoint, page_offset, record_index, field, json_extract_string(v, '$') AS value
FROM leaves WHERE json_type(v) <> 'NULL'
