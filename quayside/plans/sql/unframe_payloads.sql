WITH framed AS (
    SELECT *, if(octet_length(body) > 0, ('0x' || hex(body)[1:2])::INT, NULL) AS magic
    FROM sensor_messages
)
SELECT seq, queue, magic,
       if(magic = 0, substr(hex(body), 3), NULL) AS payload_hex,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN magic IS NULL THEN 'empty_body'
            WHEN magic <> 0 THEN 'bad_magic' END AS error
FROM framed
