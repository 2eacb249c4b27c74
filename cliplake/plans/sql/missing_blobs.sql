-- Rows with a blob path whose blob is not stored.
SELECT id, blob_hash, mime FROM clips
WHERE coalesce(blob_path, '') <> '' AND blob_hash NOT IN (SELECT blob_hash FROM blobs)
