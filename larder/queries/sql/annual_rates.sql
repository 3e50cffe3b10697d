WITH annual AS (
    SELECT series_id, year(ref_date)::INT AS year, count(*) AS months,
           printf('%.4f', (list_reduce(
               list(1 + rate_pct / 100 ORDER BY ref_date), lambda a, b: a * b
           ) - 1) * 100)::DOUBLE + 0 AS annual_pct,
           max(year(ref_date)) OVER (PARTITION BY series_id) AS base_year
    FROM stored_rates
    GROUP BY series_id, year(ref_date)
)
SELECT series_id, year, months, annual_pct, year = base_year AS is_base_year FROM annual
