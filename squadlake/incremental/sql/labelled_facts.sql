-- Players are numbered by load, and within a load by id.
WITH player_keys AS (
    SELECT
        player_id,
        row_number() OVER (ORDER BY min(loaded_at) >= TIMESTAMP '2025-01-01', player_id)
            AS player_key
    FROM snapshots
    GROUP BY player_id
),
facts AS (
    SELECT *, processed_at::DATE AS snapshot_date FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY team_id, player_id, processed_at::DATE ORDER BY processed_at DESC, row_id DESC
    ) = 1
)
SELECT
    snapshot_date, f.team_id, f.player_id, player_key, f.season, team_name, league,
    p.name, p.nationality,
    f.position_group, f.transfer_value_eur, f.performance_score, f.market_tier
FROM facts f
JOIN current_players p ON p.player_id = f.player_id
JOIN player_keys k ON k.player_id = f.player_id
LEFT JOIN teams t ON t.team_id = f.team_id
