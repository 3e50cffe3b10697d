WITH requests AS (
    SELECT DISTINCT fetch_id, shop_id, url, status, fetched_at FROM page_fetches
), checked AS (
    SELECT *,
           fetched_at < lag(fetched_at) OVER (PARTITION BY shop_id ORDER BY fetched_at, fetch_id)
               + INTERVAL 1 SECOND AS hurried,
           EXISTS (
               SELECT 1 FROM requests kept
               WHERE kept.shop_id = r.shop_id AND kept.url = r.url
                 AND kept.status NOT IN (404, 500, 502, 503)
                 AND (kept.fetched_at, kept.fetch_id) < (r.fetched_at, r.fetch_id)
                 AND kept.fetched_at >= r.fetched_at - INTERVAL 24 HOUR
           ) AS cached
    FROM requests r
)
SELECT shop_id, fetched_at::DATE AS fetch_day, count(*) AS requests,
       count(*) FILTER (hurried) AS too_fast, count(*) FILTER (cached) AS needless,
       count(*) FILTER (status IN (403, 429)) AS refused
FROM checked
GROUP BY ALL
