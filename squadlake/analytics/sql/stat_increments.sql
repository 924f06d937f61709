SELECT *, coalesce(d_goals < 0 OR d_assists < 0 OR d_appearances < 0, false) AS is_correction
FROM (
    SELECT
        player_id,
        processed_at,
        season,
        lag(processed_at) OVER in_season AS previous_at,
        goals::BIGINT - lag(goals, 1, 0) OVER in_season AS d_goals,
        assists::BIGINT - lag(assists, 1, 0) OVER in_season AS d_assists,
        appearances::BIGINT - lag(appearances, 1, 0) OVER in_season AS d_appearances
    FROM observations
    WINDOW in_season AS (PARTITION BY player_id, season ORDER BY processed_at)
)
WHERE d_goals <> 0 OR d_assists <> 0 OR d_appearances <> 0
