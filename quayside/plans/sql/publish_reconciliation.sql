WITH sent AS (
    SELECT queue, lower(body_md5) AS digest, count(DISTINCT publish_id) AS n
    FROM publishes WHERE body_md5 IS NOT NULL GROUP BY ALL
), landed AS (
    SELECT queue, md5(body) AS digest, count(*) AS n
    FROM order_messages WHERE body IS NOT NULL GROUP BY ALL
)
SELECT queue, digest AS body_md5,
       coalesce(sent.n, 0) AS n_published,
       coalesce(landed.n, 0) AS n_received,
       CASE WHEN landed.n IS NULL THEN 'missing'
            WHEN sent.n IS NULL THEN 'unexpected'
            WHEN landed.n > sent.n THEN 'duplicated'
            WHEN landed.n < sent.n THEN 'short'
            ELSE 'ok' END AS status
FROM sent FULL JOIN landed USING (queue, digest)
