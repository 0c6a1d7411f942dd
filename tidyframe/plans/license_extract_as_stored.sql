-- The licenses extract as stored.
SELECT * FROM license_extract
