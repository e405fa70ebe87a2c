WITH RECURSIVE links AS (
    SELECT c.channel_id, p.channel_id AS predecessor,
           coalesce(p.close_reason IN ('store_failed', 'connection_lost'), false) AS after_failure
    FROM channels c
    LEFT JOIN channels p ON p.channel_id = c.prev_channel_id AND p.opened_at < c.opened_at
), lineage AS (
    SELECT channel_id, channel_id AS root_channel_id,
           0::BIGINT AS n_restarts, 0::BIGINT AS n_failures
    FROM links WHERE predecessor IS NULL
    UNION ALL
    SELECT links.channel_id, root_channel_id, n_restarts + 1, n_failures + after_failure::INT
    FROM lineage JOIN links ON links.predecessor = lineage.channel_id
)
SELECT * FROM lineage
