SELECT shop_id, url, fetch_id, status, fetched_at, length(body) AS body_chars
FROM page_fetches
WHERE status BETWEEN 200 AND 299
  AND fetched_at BETWEEN TIMESTAMP '2025-03-03 00:00:00' AND TIMESTAMP '2025-03-04 00:00:00'
QUALIFY row_number() OVER (PARTITION BY shop_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
