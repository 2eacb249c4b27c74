-- Number of existing rows the deletion requests name.
SELECT count(*) AS deleted FROM clips
WHERE id IN (SELECT clip_id FROM delete_requests WHERE clip_id IS NOT NULL)
