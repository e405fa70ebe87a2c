SELECT m.seq, m.channel_id, m.delivery_tag, a.delivery_tag AS ack_tag, a.acked_at,
       epoch_us(a.acked_at) - epoch_us(m.received_at) AS wait_us
FROM activity_messages m
LEFT JOIN acks a ON a.channel_id = m.channel_id AND a.delivery_tag >= m.delivery_tag
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY a.acked_at, a.delivery_tag) = 1
