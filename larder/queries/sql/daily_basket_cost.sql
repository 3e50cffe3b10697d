WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), lines AS (
    SELECT shop_id, scraped_at::DATE AS scrape_day, is_extra,
           required_qty * min(unit_price) AS low, required_qty * max(unit_price) AS high
    FROM usable GROUP BY shop_id, scrape_day, category, is_extra, required_qty
)
SELECT shop_id, scrape_day,
       count(*) FILTER (NOT is_extra) AS core_items, count(*) FILTER (is_extra) AS extra_items,
       sum(low) FILTER (NOT is_extra) AS cheapest_core, sum(low) AS cheapest_full,
       sum(high) FILTER (NOT is_extra) AS dearest_core, sum(high) AS dearest_full
FROM lines
GROUP BY shop_id, scrape_day
HAVING core_items > 0
