SELECT seq, queue, hex(body) AS payload_hex, if(body IS NULL, 'null_body', NULL) AS error
FROM ticket_messages
