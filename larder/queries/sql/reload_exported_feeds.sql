WITH latest AS (
    SELECT DISTINCT * FROM feed_records
    QUALIFY scraped_at::DATE = max(scraped_at::DATE) OVER (PARTITION BY shop_id)
), inserted AS (
    SELECT * FROM latest
    JOIN basket_categories USING (category)
    ANTI JOIN stored_products USING (shop_id, name)
    WHERE name <> '' AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY shop_id, name ORDER BY record_id) = 1
)
SELECT shop_id, name, row_number() OVER (PARTITION BY shop_id ORDER BY record_id) AS load_order,
       category_id, brand, price, pack_label,
       if(isfinite(unit_price), unit_price, NULL) AS unit_price, url
FROM inserted
