WITH records AS (
    SELECT DISTINCT record_id, shop_id, unit_price, scraped_at::DATE AS day FROM feed_records
    WHERE isfinite(unit_price) AND unit_price > 0
), uplifts AS (
    SELECT shop_id, day, count(*) FILTER (ref_date > day) AS rates_applied,
           product(if(ref_date > day, 1 + rate_pct / 100, 1)) AS uplift
    FROM (SELECT DISTINCT shop_id, day FROM records)
    JOIN shops USING (shop_id) JOIN stored_rates USING (series_id)
    GROUP BY ALL
)
SELECT record_id, shop_id, unit_price, rates_applied, unit_price * uplift AS real_unit_price
FROM records LEFT JOIN uplifts USING (shop_id, day)
