WITH sized AS (
    SELECT *, regexp_extract(lower(pack_label), '(kg|l)$') AS unit,
           try_cast(regexp_extract(lower(pack_label), '^([0-9]+(\.[0-9]+)?)(kg|l)$', 1) AS DOUBLE)
               AS size
    FROM feed_records
    WHERE url <> '' AND isfinite(unit_price) AND unit_price > 0 AND size > 0
    QUALIFY row_number() OVER (PARTITION BY shop_id, url, scraped_at ORDER BY record_id DESC) = 1
)
SELECT shop_id, url, scraped_at, lag(size) OVER listing AS old_size, size AS new_size,
       lag(unit_price) OVER listing AS old_unit_price, unit_price AS new_unit_price
FROM sized
WINDOW listing AS (PARTITION BY shop_id, url ORDER BY scraped_at)
QUALIFY unit = lag(unit) OVER listing AND size < old_size AND unit_price > old_unit_price
