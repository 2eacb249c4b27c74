-- Source-URL format per offer.
WITH o AS (SELECT offer_id, list(DISTINCT mime) AS m FROM offer_parts GROUP BY offer_id)
SELECT offer_id,
       CASE WHEN list_contains(m, 'chromium/x-source-url') THEN 'chromium/x-source-url'
            WHEN list_contains(m, 'text/x-moz-url') THEN 'text/x-moz-url' END AS url_mime
FROM o
