WITH annual AS (
    SELECT series_id, year(ref_date)::INT AS year, count(*) AS months,
           printf('%.4f', (list_reduce(
               list(1 + rate_pct / 100 ORDER BY ref_date), lambda a, b: a * b
           ) - 1) * 100)::DOUBLE + 0 AS annual_pct,
           max(year(ref_date)) OVER (PARTITION BY series_id) AS base_year
    FROM stored_rates
    GROUP BY series_id, year(ref_date)
), divisors AS (
    SELECT a.series_id, a.year,
           product(if(b.year < b.base_year, 1 + b.annual_pct / 100, 1)) AS own_year,
           product(if(b.year > a.year, 1 + b.annual_pct / 100, 1)) AS following_year
    FROM annual a JOIN annual b ON b.series_id = a.series_id AND b.year >= a.year
    WHERE a.year >= 2016 OR a.year = a.base_year
    GROUP BY ALL
)
SELECT product_id, year,
       price / nullif(own_year, 0) AS own_year_price,
       price / nullif(following_year, 0) AS following_year_price
FROM stored_products JOIN shops USING (shop_id) JOIN divisors USING (series_id)
WHERE isfinite(price) AND price > 0
