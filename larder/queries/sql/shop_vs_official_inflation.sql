WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND NOT is_extra
), lines AS (
    SELECT shop_id, category, date_trunc('month', scraped_at)::DATE AS scrape_month,
           required_qty * min(unit_price) AS cost
    FROM usable GROUP BY shop_id, category, scrape_month, required_qty
), changes AS (
    SELECT b.shop_id, b.scrape_month, count(*) AS items, sum(b.cost) / sum(a.cost) AS basket_factor
    FROM lines b
    JOIN lines a ON a.shop_id = b.shop_id AND a.category = b.category
        AND a.scrape_month + INTERVAL 1 MONTH = b.scrape_month
    GROUP BY ALL
)
SELECT changes.*, 1 + rate_pct / 100 AS official_factor,
       basket_factor / nullif(official_factor, 0) AS real_factor
FROM changes
LEFT JOIN shops USING (shop_id)
LEFT JOIN stored_rates r ON r.series_id = shops.series_id AND r.ref_date = scrape_month
