-- Clean licenses with a term: both dates are there, and the second is not before the first.
SELECT * FROM (@clean_licenses@) AS licenses WHERE license_term_start_date <= license_term_expiration_date
