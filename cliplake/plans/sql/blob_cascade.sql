-- Blobs used by deleted rows and by no surviving row.
WITH gone AS (SELECT coalesce(blob_hash, '0') AS h FROM clips
              WHERE id IN (SELECT clip_id FROM delete_requests WHERE clip_id IS NOT NULL)),
     kept AS (SELECT coalesce(blob_hash, '0') AS h FROM clips
              WHERE id NOT IN (SELECT clip_id FROM delete_requests WHERE clip_id IS NOT NULL))
SELECT blob_hash FROM blobs
WHERE blob_hash IN (SELECT h FROM gone WHERE h <> '0') AND blob_hash NOT IN (SELECT h FROM kept)
