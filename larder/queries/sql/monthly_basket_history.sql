WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND NOT is_extra
), lines AS (
    SELECT shop_id, min(unit_price) * required_qty AS low, max(unit_price) * required_qty AS high
    FROM eligible GROUP BY shop_id, category, required_qty
), totals AS (
    SELECT shop_id, sum(low) AS low, sum(high) AS high FROM lines GROUP BY shop_id
), divisors AS (
    SELECT r.series_id, r.ref_date,
           nullif(coalesce(product(1 + later.rate_pct / 100), 1), 0) AS divisor
    FROM stored_rates r
    LEFT JOIN stored_rates later ON later.series_id = r.series_id AND later.ref_date > r.ref_date
    WHERE r.ref_date >= DATE '2016-01-01'
    GROUP BY ALL
)
SELECT shop_id, ref_date, low / divisor AS cheapest_core, high / divisor AS dearest_core
FROM totals JOIN shops USING (shop_id) JOIN divisors USING (series_id)
