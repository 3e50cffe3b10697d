WITH RECURSIVE eligible AS (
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
), annual AS (
    SELECT series_id, year(ref_date)::INT AS year, count(*) AS months,
           printf('%.4f', (list_reduce(
               list(1 + rate_pct / 100 ORDER BY ref_date), lambda a, b: a * b
           ) - 1) * 100)::DOUBLE + 0 AS annual_pct,
           max(year(ref_date)) OVER (PARTITION BY series_id) AS base_year
    FROM stored_rates
    GROUP BY series_id, year(ref_date)
), years AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY year DESC) AS step
    FROM annual WHERE year >= 2016 OR year = base_year
), walk AS (
    SELECT shop_id, series_id, step, year, annual_pct,
           [low.core_total, low.core_total + low.extra_total,
            high.core_total, high.core_total + high.extra_total] AS amounts
    FROM totals low JOIN totals high USING (shop_id)
    JOIN shops USING (shop_id) JOIN years USING (series_id)
    WHERE low.tier = 'cheapest' AND high.tier = 'dearest' AND step = 1
    UNION ALL
    SELECT shop_id, y.series_id, y.step, y.year, y.annual_pct,
           [amount / nullif(1 + y.annual_pct / 100, 0) FOR amount IN amounts]
    FROM walk JOIN years y ON y.series_id = walk.series_id AND y.step = walk.step + 1
)
SELECT shop_id, year, annual_pct,
       printf('%.2f', amounts[1])::DOUBLE AS cheapest_core,
       printf('%.2f', amounts[2])::DOUBLE AS cheapest_full,
       printf('%.2f', amounts[3])::DOUBLE AS dearest_core,
       printf('%.2f', amounts[4])::DOUBLE AS dearest_full
FROM walk
