WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND url <> ''
), monthly AS (
    SELECT *, date_trunc('month', scraped_at)::DATE AS scrape_month FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, url, category, scrape_month ORDER BY scraped_at DESC, record_id DESC
    ) = 1
), links AS (
    SELECT b.category, b.scrape_month, count(a.unit_price) AS matched,
           exp(avg(ln(b.unit_price / a.unit_price))) AS link
    FROM monthly b
    LEFT JOIN monthly a ON a.shop_id = b.shop_id AND a.url = b.url AND a.category = b.category
        AND a.scrape_month + INTERVAL 1 MONTH = b.scrape_month
    GROUP BY ALL
)
SELECT *,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY category ORDER BY scrape_month) AS level
FROM links
