-- Clean owner rows that name a person by first name, middle initial and last name, folded:
-- lower case, no outer white space, no punctuation in the middle initial.
WITH owners AS (@clean_owners@), folded AS (
  SELECT account_number,
    lower(regexp_replace(coalesce(owner_first_name, ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS first_name,
    lower(regexp_replace(regexp_replace(coalesce(owner_middle_initial, ''), '\p{P}', '', 'g'), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS middle_initial,
    lower(regexp_replace(coalesce(owner_last_name, ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS last_name,
    lower(regexp_replace(coalesce(suffix, ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS suffix
  FROM owners
)
SELECT DISTINCT * FROM folded
WHERE account_number <> '' AND first_name <> '' AND middle_initial <> '' AND last_name <> ''
