WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT queue, seq, epoch_us(received_at) AS t,
           row_number() OVER (PARTITION BY queue ORDER BY seq) AS place,
           coalesce(max_elements_per_store, 12500) AS max_count,
           coalesce(store_time_interval, 1800000)::HUGEINT * 1000 AS max_age
    FROM activity_messages LEFT JOIN queue_configs USING (queue)
), walk AS (
    -- Each row holds the open block after its message. Place 0 is the start.
    SELECT queue, seq, 0::BIGINT AS place, 0::BIGINT AS block_id, NULL::VARCHAR AS closed_by,
           0 AS held, t AS anchor
    FROM numbered WHERE numbered.place = 1
    UNION ALL
    SELECT m.queue, m.seq, m.place, w.block_id + (w.closed_by IS NOT NULL)::INT,
           CASE WHEN w.held + 1 >= m.max_count THEN 'count'
                WHEN m.t > w.anchor + m.max_age THEN 'age' END AS why,
           if(why IS NULL, w.held + 1, 0), if(why IS NULL, w.anchor, m.t)
    FROM walk w JOIN numbered m ON m.queue = w.queue AND m.place = w.place + 1
)
SELECT seq, queue, block_id, closed_by FROM walk WHERE place > 0
