WITH unacked AS (
    SELECT c.channel_id, c.queue, c.close_reason,
           EXISTS (SELECT 1 FROM activity_messages r
                   WHERE r.queue = m.queue AND r.body IS NOT DISTINCT FROM m.body
                     AND r.channel_id <> m.channel_id AND r.redelivered
                     AND r.received_at >= c.closed_at) AS has_returned
    FROM activity_messages m JOIN channels c USING (channel_id)
    WHERE c.closed_at IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM acks a
                      WHERE a.channel_id = m.channel_id AND a.delivery_tag >= m.delivery_tag)
)
SELECT channel_id, queue, close_reason,
       count(*) AS n_unacked,
       count(*) FILTER (has_returned) AS n_returned,
       count(*) FILTER (NOT has_returned) AS n_missing
FROM unacked
GROUP BY channel_id, queue, close_reason
