WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT channel_id, delivery_tag, epoch_us(received_at) AS t,
           row_number() OVER (PARTITION BY channel_id ORDER BY delivery_tag) AS place
    FROM activity_messages
), walk AS (
    -- Each row holds the open block after its message. Place 0 is the opening of the channel.
    SELECT channel_id,
           coalesce(max_elements_per_store, 12500) AS max_count,
           coalesce(store_time_interval, 1800000)::HUGEINT * 1000 AS max_age,
           0::BIGINT AS place, NULL::BIGINT AS delivery_tag, false AS is_due,
           0 AS held, epoch_us(opened_at) AS anchor
    FROM channels LEFT JOIN queue_configs USING (queue)
    WHERE coalesce(acknowledge_receipt, true)
    UNION ALL
    SELECT m.channel_id, w.max_count, w.max_age, m.place, m.delivery_tag,
           w.held + 1 >= w.max_count OR m.t > w.anchor + w.max_age AS closes,
           if(closes, 0, w.held + 1), if(closes, m.t, w.anchor)
    FROM walk w JOIN numbered m ON m.channel_id = w.channel_id AND m.place = w.place + 1
)
SELECT channel_id, delivery_tag, queue, if(is_due, 'missing', 'unexpected') AS finding
FROM (SELECT channel_id, delivery_tag, is_due FROM walk WHERE is_due)
FULL JOIN (SELECT DISTINCT channel_id, delivery_tag, true AS is_sent FROM acks)
    USING (channel_id, delivery_tag)
JOIN channels USING (channel_id)
WHERE is_due IS NULL OR is_sent IS NULL
