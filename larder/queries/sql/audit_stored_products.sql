WITH described AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id, name) AS namesakes,
           coalesce(isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0,
                    false) AS rankable,
           regexp_extract(lower(pack_label), '(kg|l)$') AS label_unit,
           try_cast(regexp_extract(lower(pack_label), '^([0-9]+(\.[0-9]+)?)(kg|l)$', 1) AS DOUBLE)
               AS size
    FROM stored_products LEFT JOIN basket_categories USING (category_id)
), findings AS (
    SELECT product_id, unnest([
        CASE WHEN shop_id NOT IN (SELECT shop_id FROM shops) THEN 'unknown_shop' END,
        CASE WHEN category IS NULL THEN 'unknown_category' END,
        CASE WHEN namesakes > 1 THEN 'shared_name' END,
        CASE WHEN coalesce(brand, '') = '' THEN 'no_brand' END,
        CASE WHEN NOT rankable THEN 'not_rankable' END,
        CASE WHEN coalesce(size, 0) = 0 THEN 'bad_label' END,
        CASE WHEN size > 0 AND label_unit <> lower(unit) THEN 'wrong_unit' END,
        CASE WHEN rankable AND size > 0 AND abs(unit_price - price / size) > 0.0051::DOUBLE
             THEN 'wrong_unit_price' END
    ]) AS finding, shop_id
    FROM described
)
SELECT * FROM findings WHERE finding IS NOT NULL
