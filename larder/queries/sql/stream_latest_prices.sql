SELECT shop_id, url, record_id, scraped_at, name, price, unit_price,
       min(scraped_at) OVER listing AS first_seen_at, min(price) OVER listing AS lowest_price
FROM feed_records
WHERE url <> '' AND isfinite(price) AND price > 0
WINDOW listing AS (PARTITION BY shop_id, url)
QUALIFY row_number() OVER (listing ORDER BY scraped_at DESC, record_id DESC) = 1
