WITH filed AS (
    SELECT
        player_id,
        position,
        position_group,
        count(*) OVER (PARTITION BY position, position_group)
            / count(*) OVER (PARTITION BY position) AS share
    FROM current_players
    WHERE position IS NOT NULL AND position_group IS NOT NULL
)
SELECT
    player_id,
    position,
    position_group,
    first_value(position_group) OVER most_common_first AS usual_group,
    first_value(share) OVER most_common_first AS usual_share
FROM filed
WINDOW most_common_first AS (PARTITION BY position ORDER BY share DESC, position_group)
QUALIFY position_group <> usual_group
