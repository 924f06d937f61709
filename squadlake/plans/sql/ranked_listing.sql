SELECT
    row_number() OVER (ORDER BY performance_rank, player_id, row_id) AS place,
    row_id, player_id, name, performance_score, performance_rank
FROM ranked_snapshots
