WITH waits AS (
    SELECT queue, make_timestamp(epoch_us(received_at))::DATE AS received_day,
           (SELECT epoch_us(min(a.acked_at)) FROM acks a
            WHERE a.channel_id = m.channel_id AND a.delivery_tag >= m.delivery_tag)
               - epoch_us(received_at) AS wait_us
    FROM activity_messages m
)
SELECT queue, received_day,
       count(*) AS n_messages,
       count(*) FILTER (wait_us IS NULL) AS n_never_acked,
       count(*) FILTER (wait_us > coalesce(store_time_interval, 1800000)::HUGEINT * 1000)
           AS n_overdue,
       max(wait_us) AS max_wait_us
FROM waits LEFT JOIN queue_configs USING (queue)
GROUP BY queue, received_day
