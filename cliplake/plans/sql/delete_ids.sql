-- The history left after deleting the requested rows.
SELECT id, time, hash, coalesce(text, '') AS text, mime, coalesce(metadata, '') AS metadata,
       coalesce(url, '') AS url, coalesce(blob_path, '') AS blob_path, coalesce(blob_hash, '0') AS blob_hash
FROM clips WHERE id NOT IN (SELECT clip_id FROM delete_requests WHERE clip_id IS NOT NULL)
