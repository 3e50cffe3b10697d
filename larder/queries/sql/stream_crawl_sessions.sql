WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY shop_id ORDER BY fetched_at)
               + INTERVAL 300 SECOND AS opens
    FROM (SELECT DISTINCT fetch_id, shop_id, fetched_at, status FROM page_fetches)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shop_id ORDER BY fetched_at) AS run
    FROM marked
)
SELECT shop_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (status BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (status BETWEEN 300 AND 399) AS redirected,
       count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 399) AS failed
FROM numbered
GROUP BY shop_id, run
