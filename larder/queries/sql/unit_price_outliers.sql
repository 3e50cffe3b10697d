WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), monthly AS (
    SELECT *, date_trunc('month', scraped_at)::DATE AS scrape_month FROM usable
), medians AS (
    SELECT category, scrape_month,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_unit_price
    FROM monthly GROUP BY category, scrape_month
)
SELECT record_id, shop_id, category, scrape_month, unit_price, median_unit_price,
       if(unit_price > median_unit_price, 'high', 'low') AS side
FROM monthly JOIN medians USING (category, scrape_month)
WHERE unit_price > 4 * median_unit_price OR unit_price < median_unit_price / 4
