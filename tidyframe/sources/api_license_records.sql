-- License records of complete runs of the licenses endpoint.
SELECT fetch_id, page_offset, record_index,
       json_extract_string(rec, '$.id') AS id,
       json_extract_string(rec, '$.license_id') AS license_id,
       json_extract_string(rec, '$.account_number') AS account_number,
       json_extract_string(rec, '$.site_number') AS site_number,
       json_extract_string(rec, '$.legal_name') AS legal_name,
       json_extract_string(rec, '$.address') AS address,
       json_extract_string(rec, '$.city') AS city,
       json_extract_string(rec, '$.state') AS state,
       json_extract_string(rec, '$.zip_code') AS zip_code,
       json_extract_string(rec, '$.ward') AS ward,
       json_extract_string(rec, '$.precinct') AS precinct,
       json_extract_string(rec, '$.police_district') AS police_district,
       json_extract_string(rec, '$.community_area') AS community_area,
       json_extract_string(rec, '$.license_code') AS license_code,
       json_extract_string(rec, '$.license_description') AS license_description,
       json_extract_string(rec, '$.application_type') AS application_type,
       json_extract_string(rec, '$.license_start_date') AS license_start_date,
       json_extract_string(rec, '$.expiration_date') AS expiration_date,
       json_extract_string(rec, '$.date_issued') AS date_issued,
       json_extract_string(rec, '$.license_status') AS license_status,
       json_extract_string(rec, '$.latitude') AS latitude,
       json_extract_string(rec, '$.longitude') AS longitude
FROM (@api_delivered_records@) AS r WHERE endpoint = 'licenses'
