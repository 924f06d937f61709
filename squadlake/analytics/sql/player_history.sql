WITH compared AS (
    SELECT
        *,
        (team_id, position_group, transfer_value_eur) IS DISTINCT FROM
            lag((team_id, position_group, transfer_value_eur))
                OVER (PARTITION BY player_id ORDER BY processed_at) AS is_new
    FROM observations
),
numbered AS (
    SELECT
        *,
        (sum(is_new::INTEGER) OVER (PARTITION BY player_id ORDER BY processed_at))::INTEGER
            AS version_number
    FROM compared
)
SELECT
    player_id, version_number, team_id, position_group, transfer_value_eur,
    min(processed_at) AS valid_from,
    lead(min(processed_at)) OVER (PARTITION BY player_id ORDER BY version_number) AS valid_to,
    count(*) AS n_observations
FROM numbered
GROUP BY player_id, version_number, team_id, position_group, transfer_value_eur
