WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND NOT is_extra
), lines AS (
    SELECT shop_id, category, min(unit_price) * required_qty AS cost
    FROM eligible GROUP BY shop_id, category, required_qty
), totals AS (
    SELECT shop_id,
           printf('%.2f', list_reduce(list(cost ORDER BY category), lambda a, b: a + b))::DOUBLE
               AS core_total
    FROM lines GROUP BY shop_id
    HAVING count(*) = (SELECT count(*) FROM basket_categories WHERE NOT is_extra)
)
SELECT shop_id, city, core_total,
       rank() OVER (PARTITION BY city ORDER BY core_total) AS city_rank,
       count(*) OVER (PARTITION BY city) AS city_shops,
       min(core_total) OVER (PARTITION BY city) AS city_best
FROM totals JOIN shops USING (shop_id)
WHERE city IS NOT NULL
