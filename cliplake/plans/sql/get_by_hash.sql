-- The row with fingerprint a7d127349cc39f09 (the bare PNG fingerprint).
SELECT id, time, hash, coalesce(text, '') AS text, mime, coalesce(metadata, '') AS metadata,
       coalesce(url, '') AS url, coalesce(blob_path, '') AS blob_path, coalesce(blob_hash, '0') AS blob_hash
FROM clips WHERE hash = 'a7d127349cc39f09'
