WITH months AS (
    SELECT
        player_id,
        unnest(generate_series(
            date_trunc('month', min(processed_at)),
            (SELECT max(processed_at) FROM snapshots),
            INTERVAL 1 MONTH
        )) AS month_start
    FROM snapshots
    GROUP BY player_id
),
ranked AS (
    SELECT
        month_start::DATE AS month_start,
        m.player_id,
        performance_score,
        (dense_rank() OVER (
            PARTITION BY month_start ORDER BY performance_score DESC NULLS LAST
        ))::INTEGER AS performance_rank
    FROM months m
    ASOF JOIN observations o
        ON m.player_id = o.player_id AND m.month_start + INTERVAL 1 MONTH > o.processed_at
)
SELECT
    *,
    lag(performance_rank) OVER (PARTITION BY player_id ORDER BY month_start) - performance_rank
        AS rank_gain
FROM ranked
