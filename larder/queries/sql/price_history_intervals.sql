WITH observations AS (
    SELECT * FROM feed_records
    WHERE url <> '' AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY shop_id, url, scraped_at ORDER BY record_id DESC) = 1
), marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY shop_id, url ORDER BY scraped_at)
               AS opens
    FROM observations
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY shop_id, url ORDER BY scraped_at) AS run
    FROM marked
), runs AS (
    SELECT shop_id, url, run, price, min(scraped_at) AS started_at, count(*) AS observations
    FROM numbered GROUP BY ALL
)
SELECT shop_id, url, started_at AS valid_from,
       lead(started_at) OVER (PARTITION BY shop_id, url ORDER BY run) AS valid_to,
       price, observations
FROM runs
