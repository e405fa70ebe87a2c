WITH sent AS (
    SELECT queue, published_at,
           (SELECT min(received_at) FROM order_messages m
            WHERE m.queue = p.queue AND md5(m.body) = lower(p.body_md5)) AS landed_at
    FROM (SELECT DISTINCT * FROM publishes WHERE body_md5 IS NOT NULL) p
), moves AS (
    SELECT queue, published_at AS instant, true AS is_publish FROM sent
    UNION ALL
    SELECT queue, greatest(published_at, landed_at), false FROM sent WHERE landed_at IS NOT NULL
), hours AS (
    SELECT queue, timezone('UTC', date_trunc('hour', timezone('UTC', instant))) AS hour_start,
           count(*) FILTER (is_publish) AS n_published,
           count(*) FILTER (NOT is_publish) AS n_taken
    FROM moves
    GROUP BY ALL
)
SELECT *,
       (sum(n_published - n_taken) OVER (PARTITION BY queue ORDER BY hour_start))::BIGINT AS backlog
FROM hours
