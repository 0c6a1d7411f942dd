-- Owners with 'Last, First M' appended, NULL parts skipped.
SELECT account_number, legal_name, owner_first_name, owner_middle_initial, owner_last_name, suffix, legal_entity_owner, title,
    trim(concat_ws(' ', concat_ws(', ', owner_last_name, owner_first_name), owner_middle_initial), ' ') AS full_name
FROM owner_extract
