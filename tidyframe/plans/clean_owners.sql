-- Clean owners: text key, title-cased name parts, 'Last, First M' skipping NULL
-- parts, trimmed text, each distinct row once.
WITH named AS (
  SELECT
    trim(CAST(account_number AS VARCHAR), ' ') AS account_number,
    trim(legal_name, ' ') AS legal_name,
    trim(array_to_string(list_transform(string_split(owner_first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS owner_first_name,
    trim(array_to_string(list_transform(string_split(owner_middle_initial, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS owner_middle_initial,
    trim(array_to_string(list_transform(string_split(owner_last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS owner_last_name,
    trim(suffix, ' ') AS suffix,
    trim(legal_entity_owner, ' ') AS legal_entity_owner,
    trim(title, ' ') AS title
  FROM owner_extract
)
SELECT DISTINCT
    account_number, legal_name, owner_first_name, owner_middle_initial, owner_last_name, suffix, legal_entity_owner, title,
    trim(concat_ws(' ', concat_ws(', ', owner_last_name, owner_first_name), owner_middle_initial), ' ') AS full_name
FROM named
