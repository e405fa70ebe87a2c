WITH waiting AS (
    SELECT queue, count(*) AS n, coalesce(sum(octet_length(body)), 0) AS size
    FROM text_messages
    GROUP BY queue
), reads AS (
    SELECT unnest([1, 2, 3, 4]) AS read_no, * FROM waiting
)
SELECT read_no, queue,
       if(read_no < 4, n, 0) AS n_messages,
       if(read_no < 4, size, 0)::BIGINT AS n_bytes
FROM reads
