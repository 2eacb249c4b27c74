-- First 40 substring hits for 'example.org/en' in id order.
WITH hits AS (
  SELECT id FROM clips
  WHERE translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%example.org/en%'
     OR translate(coalesce(metadata, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%example.org/en%'
     OR translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%example.org/en%')
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id FROM hits ORDER BY id LIMIT 40
