-- Owners with the account number as unpadded text.
SELECT
    trim(CAST(account_number AS VARCHAR), ' ') AS account_number,
    legal_name,
    owner_first_name,
    owner_middle_initial,
    owner_last_name,
    suffix,
    legal_entity_owner,
    title
FROM owner_extract
