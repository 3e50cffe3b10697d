WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), picks AS (
    SELECT 'cheapest' AS tier, * FROM eligible
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY unit_price, product_id) = 1
    UNION ALL
    SELECT 'dearest', * FROM eligible
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY unit_price DESC, product_id) = 1
)
SELECT tier, category, is_extra, product_id, shop_id, name, price, unit_price,
       unit_price * required_qty AS line_cost,
       sum(line_cost) OVER (PARTITION BY tier, is_extra) AS group_total
FROM picks
