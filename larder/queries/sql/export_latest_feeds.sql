SELECT DISTINCT record_id, shop_id, category, name, brand,
       if(isfinite(price), price, NULL) AS price, pack_label,
       if(isfinite(unit_price), unit_price, NULL) AS unit_price, url
FROM feed_records
QUALIFY scraped_at::DATE = max(scraped_at::DATE) OVER (PARTITION BY shop_id)
