SELECT
    processed_at,
    player_id,
    count(*) AS n_rows,
    count(DISTINCT row_id) AS n_row_ids,
    count(DISTINCT team_id) AS n_teams,
    count(DISTINCT (
        name, age, nationality, position, position_group,
        goals, assists, appearances, transfer_value_eur
    )) AS n_versions
FROM snapshots
GROUP BY processed_at, player_id
HAVING count(*) > 1
