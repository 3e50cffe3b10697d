WITH days AS (
    SELECT shop_id, scraped_at::DATE AS scrape_day, list(DISTINCT url) AS urls
    FROM feed_records WHERE url <> '' GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(urls) OVER shop, []) AS last_urls,
           coalesce(flatten(
               list(urls) OVER (shop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ), []) AS known_urls
    FROM days
    WINDOW shop AS (PARTITION BY shop_id ORDER BY scrape_day)
)
SELECT shop_id, scrape_day, len(urls) AS listed,
       len(urls) - len(list_intersect(urls, known_urls)) AS added,
       len(list_intersect(urls, known_urls)) - len(list_intersect(urls, last_urls)) AS returned,
       len(last_urls) - len(list_intersect(urls, last_urls)) AS removed
FROM compared
