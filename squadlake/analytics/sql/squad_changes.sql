WITH squads AS (
    SELECT
        team_id,
        processed_at,
        list(DISTINCT player_id) AS players,
        lag(list(DISTINCT player_id)) OVER in_order AS players_before,
        lag(processed_at) OVER in_order AS previous_at
    FROM snapshots
    GROUP BY team_id, processed_at
    WINDOW in_order AS (PARTITION BY team_id ORDER BY processed_at)
)
SELECT
    team_id,
    processed_at,
    player_id,
    if(list_contains(players, player_id), 'joined', 'left') AS change_type,
    previous_at
FROM (SELECT *, unnest(list_distinct(players || players_before)) AS player_id FROM squads)
WHERE list_contains(players, player_id) <> list_contains(players_before, player_id)
