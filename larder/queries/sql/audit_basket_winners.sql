WITH eligible AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY category_id) AS median
    FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), entrants AS (
    SELECT 'cheapest' AS tier, unit_price AS merit, * FROM eligible
    UNION ALL
    SELECT 'dearest', -unit_price, * FROM eligible
), reported AS (
    SELECT * FROM entrants
    QUALIFY row_number() OVER (PARTITION BY shop_id, tier, category ORDER BY merit, product_id) = 1
), vetted AS (
    SELECT * FROM entrants WHERE unit_price BETWEEN median / 4 AND median * 4
    QUALIFY row_number() OVER (PARTITION BY shop_id, tier, category ORDER BY merit, product_id) = 1
)
SELECT shop_id, tier, category, r.product_id, r.unit_price,
       r.unit_price * r.required_qty AS line_cost, v.product_id AS vetted_product_id,
       v.unit_price AS vetted_unit_price, v.unit_price * v.required_qty AS vetted_line_cost
FROM reported r LEFT JOIN vetted v USING (shop_id, tier, category)
WHERE r.unit_price NOT BETWEEN r.median / 4 AND r.median * 4
