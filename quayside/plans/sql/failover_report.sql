WITH hosts AS (
    SELECT c.*,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN [c.host, q.hostname, q.alternative_host]] AS names,
           (SELECT count(*) FROM activity_messages m WHERE m.channel_id = c.channel_id) AS n,
           epoch_us(c.opened_at) - epoch_us(p.closed_at) AS reconnect_us
    FROM channels c
    LEFT JOIN queue_configs q USING (queue)
    LEFT JOIN channels p ON p.channel_id = c.prev_channel_id
)
SELECT queue,
       CASE names[1] WHEN names[2] THEN 'primary' WHEN names[3] THEN 'alternative'
                     ELSE 'unknown' END AS host_role,
       count(*) AS n_channels,
       count(*) FILTER (close_reason = 'connection_lost') AS n_lost,
       sum(n)::BIGINT AS n_messages,
       max(reconnect_us) AS max_reconnect_us
FROM hosts
GROUP BY ALL
