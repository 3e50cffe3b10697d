WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), placed AS (
    SELECT coalesce(province, '') AS province, coalesce(city, '') AS city, category, shop_id,
           unit_price
    FROM eligible LEFT JOIN shops USING (shop_id)
), levels AS (
    SELECT 'city' AS level, * FROM placed
    UNION ALL SELECT 'province', * REPLACE ('' AS city) FROM placed
    UNION ALL SELECT 'all', * REPLACE ('' AS province, '' AS city) FROM placed
)
SELECT level, province, city, category, count(*) AS products, count(DISTINCT shop_id) AS shops,
       min(unit_price) AS min_unit_price, avg(unit_price) AS mean_unit_price,
       max(unit_price) AS max_unit_price
FROM levels
GROUP BY ALL
