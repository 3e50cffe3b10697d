WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND NOT is_extra
), offers AS (
    SELECT city, category, product_id, shop_id, unit_price, unit_price * required_qty AS line_cost
    FROM eligible JOIN shops USING (shop_id) WHERE city IS NOT NULL
), single_shops AS (
    SELECT city, shop_id, count(*) AS items, sum(cost) AS total
    FROM (SELECT city, shop_id, category, min(line_cost) AS cost FROM offers GROUP BY ALL)
    GROUP BY ALL
), picks AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (PARTITION BY city, category ORDER BY unit_price, product_id) = 1
), cities AS (
    SELECT city, count(*) AS items, sum(line_cost) AS split_total FROM picks GROUP BY city
)
SELECT picks.*, split_total,
       (SELECT min(total) FROM single_shops s WHERE s.city = c.city AND s.items = c.items)
           AS single_shop_total
FROM picks JOIN cities c USING (city)
