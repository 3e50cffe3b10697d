WITH current_records AS (
    SELECT * FROM feed_records WHERE url <> ''
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, url ORDER BY scraped_at DESC, record_id DESC
    ) = 1
), competitors AS (
    SELECT * FROM current_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), picks AS (
    SELECT 'cheapest' AS tier, * FROM competitors
    QUALIFY row_number() OVER (PARTITION BY shop_id, category ORDER BY unit_price, record_id) = 1
    UNION ALL
    SELECT 'dearest', * FROM competitors
    QUALIFY row_number() OVER (PARTITION BY shop_id, category ORDER BY -unit_price, record_id) = 1
)
SELECT shop_id, category, tier, record_id, url, unit_price, unit_price * required_qty AS line_cost,
       sum(line_cost) OVER (PARTITION BY shop_id, tier) AS full_total
FROM picks
