WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT queue, channel_id, epoch_us(received_at) AS t, coalesce(octet_length(body), 0) AS size,
           row_number() OVER channel AS place,
           lead(seq) OVER channel IS NULL AS is_last
    FROM activity_messages
    WINDOW channel AS (PARTITION BY queue, channel_id ORDER BY delivery_tag)
), walk AS (
    -- Each row holds its block up to its message. Place 0 stands for a block closed at the start.
    SELECT queue, channel_id,
           unnest([10, 10, 100, 100, 12500, 12500]) AS max_count,
           unnest([10000, 1800000, 10000, 1800000, 10000, 1800000])::BIGINT AS max_age_ms,
           0::BIGINT AS place, false AS is_last, 0 AS held, 0::BIGINT AS n_bytes,
           'start' AS closed_by, t AS anchor
    FROM numbered WHERE numbered.place = 1
    UNION ALL
    SELECT m.queue, m.channel_id, w.max_count, w.max_age_ms, m.place, m.is_last,
           if(w.closed_by IS NULL, w.held, 0) + 1 AS n,
           if(w.closed_by IS NULL, w.n_bytes, 0) + m.size,
           CASE WHEN n >= w.max_count THEN 'count'
                WHEN m.t > w.anchor + w.max_age_ms * 1000 THEN 'age' END AS why,
           if(why IS NULL, w.anchor, m.t)
    FROM walk w JOIN numbered m
      ON m.queue = w.queue AND m.channel_id = w.channel_id AND m.place = w.place + 1
)
SELECT queue, max_count, max_age_ms,
       count(*) FILTER (closed_by = 'count') AS n_by_count,
       count(*) FILTER (closed_by = 'age') AS n_by_age,
       sum(if(is_last AND closed_by IS NULL, held, 0))::BIGINT AS n_left_open,
       max(n_bytes) AS max_block_bytes
FROM walk
GROUP BY queue, max_count, max_age_ms
