WITH checked AS (
    SELECT DISTINCT *, date_trunc('month', scraped_at)::DATE AS scrape_month,
           CASE WHEN coalesce(name, '') = '' THEN 'no_name'
                WHEN category_id IS NULL THEN 'unknown_category'
                WHEN isfinite(price) AND price > 0 THEN 'archived'
                ELSE 'bad_price' END AS verdict
    FROM feed_records LEFT JOIN basket_categories USING (category)
)
SELECT scrape_month, verdict, count(*) AS records, count(DISTINCT shop_id) AS shops,
       count(*) FILTER (date_trunc('month', landed_at) > scrape_month) AS late_records
FROM checked
GROUP BY ALL
