-- Owner records of complete runs of the owners endpoint.
SELECT fetch_id, page_offset, record_index,
       json_extract_string(rec, '$.account_number') AS account_number,
       json_extract_string(rec, '$.legal_name') AS legal_name,
       json_extract_string(rec, '$.owner_first_name') AS owner_first_name,
       json_extract_string(rec, '$.owner_middle_initial') AS owner_middle_initial,
       json_extract_string(rec, '$.owner_last_name') AS owner_last_name,
       json_extract_string(rec, '$.suffix') AS suffix,
       json_extract_string(rec, '$.legal_entity_owner') AS legal_entity_owner,
       json_extract_string(rec, '$.title') AS title
FROM (@api_delivered_records@) AS r WHERE endpoint = 'owners'
