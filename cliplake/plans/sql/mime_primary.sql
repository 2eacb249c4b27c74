-- Best offered primary format per offer, images before texts.
WITH o AS (SELECT offer_id, list(DISTINCT mime) AS m FROM offer_parts GROUP BY offer_id)
SELECT offer_id,
       CASE WHEN list_contains(m, 'image/png') THEN 'image/png'
            WHEN list_contains(m, 'image/jpeg') THEN 'image/jpeg'
            WHEN list_contains(m, 'image/webp') THEN 'image/webp'
            WHEN list_contains(m, 'image/gif') THEN 'image/gif'
            WHEN list_contains(m, 'text/plain;charset=utf-8') THEN 'text/plain;charset=utf-8'
            WHEN list_contains(m, 'text/plain') THEN 'text/plain'
            WHEN list_contains(m, 'text/html') THEN 'text/html' END AS primary_mime
FROM o
