WITH shelved AS (
    SELECT shop_id, category_id, trim(lower(brand), ' ') AS brand_key,
           unit_price / exp(avg(ln(unit_price)) OVER shelf) AS relative_price,
           row_number() OVER (shelf ORDER BY unit_price, product_id) AS place
    FROM stored_products
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
    WINDOW shelf AS (PARTITION BY shop_id, category_id)
    QUALIFY count(*) OVER shelf >= 2
)
SELECT category_id, brand_key, count(*) AS products, count(DISTINCT shop_id) AS shops,
       exp(avg(ln(relative_price))) AS premium, count(*) FILTER (place = 1) AS cheapest_wins
FROM shelved
WHERE brand_key <> ''
GROUP BY ALL
