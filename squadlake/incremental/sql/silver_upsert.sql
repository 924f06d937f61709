SELECT
    player_id, name, age, nationality, position, position_group,
    goals, assists, appearances, transfer_value_eur,
    team_id, row_id, processed_at, first_processed_at
FROM current_players
JOIN (
    SELECT player_id, min(processed_at) AS first_processed_at FROM snapshots GROUP BY player_id
) USING (player_id)
