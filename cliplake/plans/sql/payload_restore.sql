-- Original payload: stored image bytes, else the text bytes.
SELECT c.id, c.mime,
       CASE WHEN coalesce(c.blob_path, '') = '' THEN encode(coalesce(c.text, '')) ELSE b.content END AS payload,
       coalesce(c.blob_path, '') <> '' AND b.content IS NULL AS missing_blob
FROM clips c LEFT JOIN blobs b ON c.blob_hash = b.blob_hash
