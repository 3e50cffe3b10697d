WITH observations AS (
    SELECT *, round(price * 100)::BIGINT AS cents FROM feed_records
    WHERE url <> '' AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY shop_id, url, scraped_at ORDER BY record_id DESC) = 1
)
SELECT shop_id, url, scraped_at, lag(scraped_at) OVER listing AS previous_at,
       lag(cents) OVER listing AS previous_cents, cents,
       if(cents > previous_cents, 'up', 'down') AS direction
FROM observations
WINDOW listing AS (PARTITION BY shop_id, url ORDER BY scraped_at)
QUALIFY cents <> previous_cents AND 5 * abs(cents - previous_cents) >= previous_cents
