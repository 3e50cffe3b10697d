WITH observations AS (
    SELECT *, round(price * 100)::BIGINT AS cents FROM feed_records
    WHERE url <> '' AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY shop_id, url, scraped_at ORDER BY record_id DESC) = 1
), marked AS (
    SELECT *, cents IS DISTINCT FROM lag(cents) OVER (PARTITION BY shop_id, url ORDER BY scraped_at)
               AS opens
    FROM observations
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY shop_id, url ORDER BY scraped_at) AS run
    FROM marked
), runs AS (
    SELECT shop_id, url, run, cents, min(scraped_at) AS started_at, count(*) AS observations
    FROM numbered GROUP BY ALL
)
SELECT shop_id, url, started_at, lead(started_at) OVER listing AS ended_at,
       lag(cents) OVER listing AS before_cents, cents AS dip_cents,
       lead(cents) OVER listing AS after_cents
FROM runs
WINDOW listing AS (PARTITION BY shop_id, url ORDER BY run)
QUALIFY 10 * cents <= 9 * before_cents AND 10 * cents <= 9 * after_cents
    AND ended_at <= started_at + INTERVAL 60 DAY
