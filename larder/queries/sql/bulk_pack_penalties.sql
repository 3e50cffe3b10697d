WITH packs AS (
    SELECT *, trim(lower(brand), ' ') AS brand_key,
           regexp_extract(lower(pack_label), '(kg|l)$') AS unit,
           try_cast(regexp_extract(lower(pack_label), '^([0-9]+(\.[0-9]+)?)(kg|l)$', 1) AS DOUBLE)
               AS size
    FROM stored_products
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND size > 0 AND brand_key <> ''
)
SELECT p.product_id, shop_id, p.size AS pack_qty, p.unit_price, r.product_id AS rival_product_id,
       r.size AS rival_pack_qty, r.unit_price AS rival_unit_price
FROM packs p JOIN packs r USING (shop_id, category_id, brand_key, unit)
WHERE r.size < p.size AND r.unit_price < p.unit_price
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY r.unit_price, r.product_id) = 1
