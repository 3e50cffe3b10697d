SELECT shop_id, name, record_id, category_id, brand, price, pack_label, unit_price, url
FROM feed_records
JOIN basket_categories USING (category)
ANTI JOIN stored_products USING (shop_id, name)
WHERE name <> '' AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id, name ORDER BY landed_at, record_id) = 1
