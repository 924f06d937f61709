SELECT
    player_id,
    lower(trim(nationality, ' ')) AS nationality_key,
    (dense_rank() OVER (PARTITION BY nationality_key ORDER BY performance_score DESC))::INTEGER
        AS nationality_rank,
    name,
    team_id,
    performance_score
FROM current_players
WHERE nationality_key <> '' AND performance_score IS NOT NULL
QUALIFY nationality_rank <= 3
