-- Caption format of image offers.
WITH o AS (SELECT offer_id, list(DISTINCT mime) AS m FROM offer_parts GROUP BY offer_id)
SELECT offer_id,
       CASE WHEN list_has_any(m, ['image/png', 'image/jpeg', 'image/webp', 'image/gif'])
            THEN CASE WHEN list_contains(m, 'text/plain') THEN 'text/plain'
                      WHEN list_contains(m, 'text/html') THEN 'text/html' END END AS metadata_mime
FROM o
