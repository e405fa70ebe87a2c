WITH serving AS (
    SELECT * FROM channels WHERE closed_at IS NULL OR closed_at > opened_at
), outages AS (
    SELECT DISTINCT queue, closed_at AS down_at,
           (SELECT min(opened_at) FROM serving o
            WHERE o.queue = c.queue AND o.opened_at > c.closed_at) AS up_at
    FROM serving c
    WHERE NOT EXISTS (SELECT 1 FROM serving o
                      WHERE o.queue = c.queue AND o.opened_at <= c.closed_at
                        AND (o.closed_at IS NULL OR o.closed_at > c.closed_at))
)
SELECT *, epoch_us(up_at) - epoch_us(down_at) AS down_us FROM outages WHERE up_at IS NOT NULL
