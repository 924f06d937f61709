WITH steps AS (
    SELECT
        player_id,
        processed_at AS seen_at,
        lag(processed_at) OVER in_order AS last_seen_before,
        lag(team_id) OVER in_order AS from_team_id,
        team_id AS to_team_id,
        lag(transfer_value_eur) OVER in_order AS value_before_eur,
        transfer_value_eur AS value_after_eur
    FROM observations
    WINDOW in_order AS (PARTITION BY player_id ORDER BY processed_at)
)
SELECT
    player_id, seen_at, last_seen_before, from_team_id, to_team_id,
    seller.team_name AS from_team_name,
    buyer.team_name AS to_team_name,
    value_before_eur, value_after_eur
FROM steps
LEFT JOIN teams seller ON seller.team_id = from_team_id
LEFT JOIN teams buyer ON buyer.team_id = to_team_id
WHERE from_team_id <> to_team_id
