WITH RECURSIVE latest AS (
    SELECT shop_id, url, status, redirect_to FROM page_fetches
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, url ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
), redirects AS (
    SELECT * FROM latest WHERE status IN (301, 302, 303, 307, 308) AND redirect_to <> ''
), walk AS (
    SELECT shop_id, url, redirect_to AS reached, 1 AS hops FROM redirects
    UNION ALL
    SELECT walk.shop_id, walk.url, r.redirect_to, hops + 1
    FROM walk JOIN redirects r ON r.shop_id = walk.shop_id AND r.url = reached
    WHERE hops <= 20
), ends AS (
    SELECT shop_id, url, arg_max(reached, hops) AS reached, max(hops) AS n FROM walk GROUP BY ALL
)
SELECT e.shop_id, e.url, if(n <= 20, reached, NULL) AS final_url, if(n <= 20, n, NULL) AS hops,
       CASE WHEN n > 20 THEN 'too_many' WHEN page.url IS NULL THEN 'unfetched'
            WHEN status BETWEEN 200 AND 299 THEN 'resolved' ELSE 'failed' END AS outcome
FROM ends e LEFT JOIN latest page ON page.shop_id = e.shop_id AND page.url = reached
