WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), latest AS (
    SELECT * FROM usable WHERE name <> ''
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, name ORDER BY scraped_at DESC, record_id DESC
    ) = 1
)
SELECT shop_id, name, product_id, p.category_id, p.brand, r.price, r.pack_label, r.unit_price,
       r.url,
       if(p.price <> r.price OR p.pack_label IS DISTINCT FROM r.pack_label
          OR p.unit_price IS DISTINCT FROM r.unit_price OR p.url IS DISTINCT FROM r.url,
          'updated', 'unchanged') AS action
FROM stored_products p JOIN latest r USING (shop_id, name)
UNION ALL
SELECT shop_id, name, product_id, category_id, brand, price, pack_label, unit_price, url,
       'unchanged'
FROM stored_products ANTI JOIN latest USING (shop_id, name)
UNION ALL
SELECT shop_id, name, NULL, category_id, brand, price, pack_label, unit_price, url, 'inserted'
FROM latest ANTI JOIN stored_products USING (shop_id, name)
