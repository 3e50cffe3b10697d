WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND url <> ''
), winners AS (
    SELECT shop_id, scraped_at::DATE AS day, category, url, unit_price,
           unit_price * required_qty AS cost
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY shop_id, day, category ORDER BY unit_price, url) = 1
), days AS (
    SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT shop_id, day FROM winners)
), lines AS (
    SELECT * FROM days JOIN (SELECT DISTINCT shop_id, category FROM winners) USING (shop_id)
    WHERE previous_day IS NOT NULL
)
SELECT l.shop_id, l.day AS scrape_day, l.category, previous_day, a.cost AS previous_cost, b.cost,
       CASE WHEN a.url IS NULL THEN 'entered' WHEN b.url IS NULL THEN 'left'
            WHEN a.url = b.url THEN 'repriced' ELSE 'switched' END AS cause
FROM lines l
LEFT JOIN winners a ON a.shop_id = l.shop_id AND a.category = l.category AND a.day = previous_day
LEFT JOIN winners b ON b.shop_id = l.shop_id AND b.category = l.category AND b.day = l.day
WHERE a.unit_price IS DISTINCT FROM b.unit_price
