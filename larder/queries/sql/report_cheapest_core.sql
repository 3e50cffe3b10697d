WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND NOT is_extra
), picks AS (
    SELECT *, unit_price * required_qty AS cost,
           try_cast(regexp_extract(pack_label, '^[0-9]+(\.[0-9]+)?') AS DOUBLE) AS size
    FROM eligible
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, category ORDER BY unit_price, product_id
    ) = 1
), totals AS (
    SELECT shop_id,
           printf('%.2f', list_reduce(list(cost ORDER BY category), lambda a, b: a + b))::DOUBLE
               AS core_total
    FROM picks GROUP BY shop_id
)
SELECT shop_id, category, required_qty, unit, product_id, name, brand, price,
       pack_label, unit_price, url, round(required_qty / nullif(size, 0))::BIGINT AS packs,
       printf('%.2f', cost)::DOUBLE AS line_cost, core_total
FROM picks JOIN totals USING (shop_id)
