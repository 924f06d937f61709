SELECT DISTINCT
    row_id, team_id, player_id, name, age, nationality, position, position_group,
    goals, assists, appearances, transfer_value_eur, processed_at
FROM snapshots
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY team_id)
