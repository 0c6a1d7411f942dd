-- Owners with title-cased, trimmed name parts.
SELECT
    account_number,
    legal_name,
    trim(array_to_string(list_transform(string_split(owner_first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS owner_first_name,
    trim(array_to_string(list_transform(string_split(owner_middle_initial, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS owner_middle_initial,
    trim(array_to_string(list_transform(string_split(owner_last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS owner_last_name,
    suffix,
    legal_entity_owner,
    title
FROM owner_extract
