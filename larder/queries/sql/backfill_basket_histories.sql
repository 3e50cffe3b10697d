WITH lines AS (
    SELECT shop_id, scraped_at::DATE AS priced_on, is_extra,
           required_qty * min(unit_price) AS low, required_qty * max(unit_price) AS high
    FROM feed_records JOIN basket_categories USING (category)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
    GROUP BY shop_id, priced_on, category, is_extra, required_qty
), totals AS (
    SELECT shop_id, priced_on, year(priced_on)::INT AS base_year,
           sum(low) FILTER (NOT is_extra) AS cheapest_core, sum(low) AS cheapest_full,
           sum(high) FILTER (NOT is_extra) AS dearest_core, sum(high) AS dearest_full
    FROM lines
    GROUP BY shop_id, priced_on
    HAVING bool_or(NOT is_extra)
    QUALIFY priced_on = max(priced_on) OVER (PARTITION BY shop_id, year(priced_on))
), annual AS (
    SELECT series_id, year(ref_date)::INT AS year,
           1 + printf('%.4f', (list_reduce(
               list(1 + rate_pct / 100 ORDER BY ref_date), lambda a, b: a * b
           ) - 1) * 100)::DOUBLE / 100 AS factor
    FROM stored_rates
    GROUP BY series_id, year(ref_date)
), rated AS (
    SELECT shop_id, series_id, base_year, year
    FROM totals JOIN shops USING (shop_id) JOIN annual USING (series_id)
), years AS (
    SELECT * FROM rated WHERE year >= 2016 AND year < base_year
    UNION SELECT shop_id, series_id, base_year, base_year FROM rated
), divisors AS (
    SELECT shop_id, base_year, y.year,
           product(if(a.year >= y.year AND a.year < base_year, factor, 1)) AS own_year,
           product(if(a.year > y.year AND a.year <= base_year, factor, 1)) AS following_year
    FROM years y JOIN annual a USING (series_id)
    GROUP BY ALL
)
SELECT shop_id, base_year, convention, year, priced_on,
       cheapest_core / nullif(divisor, 0) AS cheapest_core,
       cheapest_full / nullif(divisor, 0) AS cheapest_full,
       dearest_core / nullif(divisor, 0) AS dearest_core,
       dearest_full / nullif(divisor, 0) AS dearest_full
FROM (UNPIVOT divisors ON own_year, following_year INTO NAME convention VALUE divisor)
JOIN totals USING (shop_id, base_year)
