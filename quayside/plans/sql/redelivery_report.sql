WITH marked AS (
    SELECT *, coalesce(octet_length(body) > 0, false)
                  AND seq > min(seq) OVER (PARTITION BY queue, body) AS is_repeat
    FROM activity_messages
)
SELECT queue, make_timestamp(epoch_us(received_at))::DATE AS received_day,
       count(*) AS n_messages,
       count(*) FILTER (is_repeat) AS n_repeats,
       coalesce(sum(octet_length(body)) FILTER (is_repeat), 0)::BIGINT AS repeat_bytes,
       count(*) FILTER (redelivered) AS n_flagged,
       count(*) FILTER (is_repeat AND NOT redelivered) AS n_unflagged_repeats
FROM marked
GROUP BY ALL
