-- Offers with neither a primary nor a URL format.
WITH o AS (SELECT offer_id, min(ts) AS ts, list_sort(list(DISTINCT mime)) AS mimes
           FROM offer_parts GROUP BY offer_id)
SELECT offer_id, ts, mimes FROM o
WHERE NOT list_has_any(mimes, ['image/png', 'image/jpeg', 'image/webp', 'image/gif',
                               'text/plain;charset=utf-8', 'text/plain', 'text/html',
                               'chromium/x-source-url', 'text/x-moz-url'])
