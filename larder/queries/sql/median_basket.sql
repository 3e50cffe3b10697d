WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), lines AS (
    SELECT shop_id, category, is_extra, count(*) AS products,
           median(unit_price) AS median_unit_price, median_unit_price * required_qty AS line_cost
    FROM eligible GROUP BY shop_id, category, is_extra, required_qty
)
SELECT * EXCLUDE (is_extra),
       sum(if(is_extra, 0, line_cost)) OVER (PARTITION BY shop_id) AS core_total,
       sum(line_cost) OVER (PARTITION BY shop_id) AS full_total
FROM lines
