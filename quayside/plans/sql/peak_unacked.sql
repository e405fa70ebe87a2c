WITH messages AS (
    SELECT m.queue, m.received_at, coalesce(octet_length(m.body), 0) AS size,
           least(c.closed_at,
                 (SELECT min(a.acked_at) FROM acks a
                  WHERE a.channel_id = m.channel_id AND a.delivery_tag >= m.delivery_tag))
               AS released_at
    FROM activity_messages m LEFT JOIN channels c USING (channel_id)
), held AS (
    SELECT * FROM messages WHERE released_at IS NULL OR released_at > received_at
), moves AS (
    SELECT queue, received_at AS instant, 1 AS n, size FROM held
    UNION ALL
    SELECT queue, released_at, -1, -size FROM held WHERE released_at IS NOT NULL
), levels AS (
    SELECT queue, instant, sum(n) OVER so_far AS n_held, sum(size) OVER so_far AS bytes_held
    FROM moves
    WINDOW so_far AS (PARTITION BY queue ORDER BY instant)
)
SELECT queue,
       coalesce(max(n_held), 0)::BIGINT AS peak_messages,
       first(instant ORDER BY n_held DESC, instant) AS peak_at,
       coalesce(max(bytes_held), 0)::BIGINT AS peak_bytes
FROM (SELECT DISTINCT queue FROM messages) LEFT JOIN levels USING (queue)
GROUP BY queue
