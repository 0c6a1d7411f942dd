-- The owners extract as stored (its names are already clean).
SELECT * FROM owner_extract
