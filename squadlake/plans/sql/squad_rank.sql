SELECT
    row_id,
    team_id,
    processed_at,
    player_id,
    performance_score,
    (dense_rank() OVER (
        PARTITION BY team_id, processed_at ORDER BY performance_score DESC NULLS LAST
    ))::INTEGER AS squad_rank
FROM snapshots
