WITH last_acks AS (
    SELECT channel_id, max(delivery_tag) AS last_ack FROM acks GROUP BY channel_id
), present AS (
    SELECT channel_id, delivery_tag::HUGEINT AS tag FROM activity_messages WHERE delivery_tag >= 1
    UNION
    -- The tag after a channel's highest ends its last gap.
    SELECT channel_id, max(delivery_tag)::HUGEINT + 1
    FROM (SELECT channel_id, delivery_tag FROM activity_messages
          UNION ALL SELECT channel_id, delivery_tag FROM acks)
    WHERE delivery_tag >= 1
    GROUP BY channel_id
), gaps AS (
    SELECT channel_id,
           lag(tag, 1, 0) OVER (PARTITION BY channel_id ORDER BY tag) + 1 AS first_tag,
           tag - 1 AS last_tag
    FROM present
)
SELECT channel_id, first_tag::BIGINT AS first_tag, last_tag::BIGINT AS last_tag,
       (last_tag - first_tag + 1)::BIGINT AS n_missing,
       if(last_ack >= first_tag, least(last_ack, last_tag) - first_tag + 1, 0)::BIGINT AS n_acked
FROM gaps LEFT JOIN last_acks USING (channel_id)
WHERE first_tag <= last_tag
