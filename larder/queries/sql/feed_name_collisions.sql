SELECT shop_id, scraped_at::DATE AS scrape_day, name, count(DISTINCT url) AS listings,
       count(DISTINCT nullif(brand, '')) AS brands,
       first(url ORDER BY landed_at, record_id) AS kept_url,
       first(unit_price ORDER BY landed_at, record_id) AS kept_unit_price,
       min(unit_price) FILTER (isfinite(unit_price) AND unit_price > 0) AS lowest_unit_price
FROM feed_records
WHERE name <> '' AND url <> ''
GROUP BY shop_id, scrape_day, name
HAVING listings >= 2
