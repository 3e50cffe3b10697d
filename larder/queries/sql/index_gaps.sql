WITH series AS (
    SELECT series_id FROM stored_rates UNION SELECT series_id FROM shops WHERE series_id IS NOT NULL
), missing AS (
    SELECT series_id, unnest(range(120)) AS n FROM series
    EXCEPT
    SELECT series_id, (year(ref_date) - 2015) * 12 + month(ref_date) - 1 FROM stored_rates
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY series_id ORDER BY n) AS run FROM missing
)
SELECT series_id,
       (DATE '2015-01-01' + to_months(min(n)::INT))::DATE AS first_month,
       (DATE '2015-01-01' + to_months(max(n)::INT))::DATE AS last_month,
       count(*)::INT AS months,
       CASE WHEN count(*) = 120 THEN 'all' WHEN min(n) = 0 THEN 'leading'
            WHEN max(n) = 119 THEN 'trailing' ELSE 'inner' END AS kind,
       (SELECT count(*) FROM shops WHERE shops.series_id = runs.series_id) AS shops
FROM runs
GROUP BY series_id, run
