SELECT
    date_trunc('month', processed_at)::DATE AS month_start,
    count(DISTINCT row_id) FILTER (loaded_at < TIMESTAMP '2025-01-01') AS n_before,
    count(DISTINCT row_id) FILTER (loaded_at >= TIMESTAMP '2025-01-01') AS n_added,
    count(DISTINCT row_id) AS n_rows,
    count(DISTINCT player_id) AS n_players
FROM snapshots
GROUP BY 1
