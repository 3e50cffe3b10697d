WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), lines AS (
    SELECT shop_id, 'cheapest' AS tier, category, is_extra, min(unit_price) * required_qty AS cost
    FROM eligible GROUP BY shop_id, category, is_extra, required_qty
    UNION ALL
    SELECT shop_id, 'dearest', category, is_extra, max(unit_price) * required_qty
    FROM eligible GROUP BY shop_id, category, is_extra, required_qty
), totals AS (
    SELECT shop_id, tier,
           count(*) FILTER (NOT is_extra) AS core_items,
           count(*) FILTER (is_extra) AS extra_items,
           printf('%.2f', list_reduce(
               list(if(NOT is_extra, cost, 0) ORDER BY category), lambda a, b: a + b
           ))::DOUBLE AS core_total,
           printf('%.2f', list_reduce(
               list(if(is_extra, cost, 0) ORDER BY category), lambda a, b: a + b
           ))::DOUBLE AS extra_total
    FROM lines
    GROUP BY shop_id, tier
    HAVING core_items > 0
)
SELECT *, printf('%.2f', core_total + extra_total)::DOUBLE AS full_total FROM totals
