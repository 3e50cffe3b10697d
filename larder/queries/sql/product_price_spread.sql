WITH shop_prices AS (
    SELECT category_id, shop_id, min(price) AS lowest,
           trim(regexp_replace(strip_accents(lower(name)), '[^a-z0-9]+', ' ', 'g')) AS name_key
    FROM stored_products
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
    GROUP BY ALL
)
SELECT category_id, name_key, count(*) AS shops, min(lowest) AS min_price,
       median(lowest) AS median_price, max(lowest) AS max_price,
       first(shop_id ORDER BY lowest, shop_id) AS cheapest_shop_id
FROM shop_prices
WHERE name_key <> ''
GROUP BY category_id, name_key
HAVING count(*) >= 2
