WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
)
SELECT date_trunc('week', scraped_at)::DATE AS week_start, coalesce(province, '') AS province,
       category, count(*) AS records,
       count(*) FILTER (landed_at > scraped_at + INTERVAL 24 HOUR) AS late_records,
       min(unit_price) AS min_unit_price, avg(unit_price) AS mean_unit_price,
       max(unit_price) AS max_unit_price
FROM usable LEFT JOIN shops USING (shop_id)
GROUP BY ALL
