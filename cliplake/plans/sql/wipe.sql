-- Rows a wipe removes.
SELECT count(*) AS deleted FROM clips
