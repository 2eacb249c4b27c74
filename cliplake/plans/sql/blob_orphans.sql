-- Stored blobs no history row refers to.
SELECT blob_hash, octet_length(content) AS bytes FROM blobs
WHERE blob_hash NOT IN (SELECT coalesce(blob_hash, '0') FROM clips)
