-- Rows whose text, caption or URL contains 'example.org/en' (ASCII case folded).
SELECT id FROM clips
WHERE translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%example.org/en%'
   OR translate(coalesce(metadata, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%example.org/en%'
   OR translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%example.org/en%'
