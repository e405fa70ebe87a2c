SELECT seq, queue, received_at, channel_id, delivery_tag, redelivered, hex(body) AS body_hex
FROM activity_messages
