WITH usable AS (
    SELECT DISTINCT * FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
      AND NOT is_extra AND url <> ''
), months AS (
    SELECT DISTINCT date_trunc('month', scraped_at)::DATE AS month_start,
           month_start + INTERVAL 1 MONTH AS cutoff
    FROM feed_records
), standing AS (
    SELECT * FROM usable
    JOIN months ON scraped_at < cutoff AND scraped_at >= cutoff - INTERVAL 45 DAY
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, url, month_start ORDER BY scraped_at DESC, record_id DESC
    ) = 1
), lines AS (
    SELECT shop_id, month_start, count(*) AS listings,
           count(*) FILTER (scraped_at < month_start) AS carried,
           required_qty * min(unit_price) AS cost
    FROM standing GROUP BY shop_id, month_start, category, required_qty
)
SELECT shop_id, month_start, sum(listings)::BIGINT AS listings, sum(carried)::BIGINT AS carried,
       count(*) AS core_items, sum(cost) AS cheapest_core
FROM lines
GROUP BY shop_id, month_start
