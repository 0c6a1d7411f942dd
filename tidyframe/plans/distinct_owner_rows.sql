-- Each distinct raw owner row once.
SELECT DISTINCT * FROM owner_extract
