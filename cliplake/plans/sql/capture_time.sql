-- Capture time of accepted offers.
SELECT offer_id, min(ts) AS time FROM offer_parts GROUP BY offer_id
HAVING bool_or(mime IN ('image/png', 'image/jpeg', 'image/webp', 'image/gif',
                        'text/plain;charset=utf-8', 'text/plain', 'text/html',
                        'chromium/x-source-url', 'text/x-moz-url'))
