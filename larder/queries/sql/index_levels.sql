WITH pairs AS (
    SELECT r.*, 1 + past.rate_pct / 100 AS factor,
           year(past.ref_date) = year(r.ref_date) AS same_year,
           date_diff('month', date_trunc('month', past.ref_date), date_trunc('month', r.ref_date))
               AS months_back
    FROM stored_rates r
    JOIN stored_rates past ON past.series_id = r.series_id AND past.ref_date <= r.ref_date
)
SELECT series_id, ref_date, year(ref_date)::INT AS year, count(*) AS seq, rate_pct,
       100 * product(factor) AS level,
       product(factor) FILTER (same_year) AS ytd_factor,
       CASE WHEN count(DISTINCT months_back) FILTER (months_back < 12) = 12
            THEN product(factor) FILTER (months_back < 12) END AS twelve_month_factor
FROM pairs
GROUP BY series_id, ref_date, rate_pct
