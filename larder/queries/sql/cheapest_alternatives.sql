WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), brands AS (
    SELECT *, trim(lower(coalesce(brand, '')), ' ') AS brand_key FROM eligible
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, category, brand_key ORDER BY unit_price, product_id
    ) = 1
)
SELECT shop_id, category,
       (row_number() OVER (PARTITION BY shop_id, category ORDER BY unit_price, product_id))::INT
           AS place,
       product_id, name, brand_key, unit_price, unit_price * required_qty AS line_cost
FROM brands
QUALIFY place <= 3
