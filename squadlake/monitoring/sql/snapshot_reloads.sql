SELECT
    team_id,
    processed_at,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(DISTINCT player_id) AS n_players,
    count(DISTINCT player_id) FILTER (n_rows > 1) AS n_reloaded
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY team_id, processed_at, player_id) AS n_rows
    FROM snapshots
)
GROUP BY team_id, processed_at
HAVING count(DISTINCT loaded_at) > 1
