WITH gaps AS (
    SELECT queue,
           lag(received_at) OVER (PARTITION BY queue ORDER BY received_at) AS idle_from,
           received_at AS idle_to,
           epoch_us(idle_to) - epoch_us(idle_from) AS idle_us
    FROM (SELECT DISTINCT queue, received_at FROM activity_messages)
)
SELECT queue,
       (row_number() OVER (PARTITION BY queue ORDER BY idle_us DESC, idle_from))::INT AS gap_rank,
       idle_from, idle_to, idle_us
FROM gaps
WHERE idle_from IS NOT NULL
QUALIFY gap_rank <= 10
