SELECT
    player_id, season, team_id, goals, assists, appearances,
    (sum(goals) OVER so_far)::BIGINT AS career_goals,
    (sum(assists) OVER so_far)::BIGINT AS career_assists,
    (sum(appearances) OVER so_far)::BIGINT AS career_appearances
FROM (
    SELECT * FROM observations
    QUALIFY processed_at = max(processed_at) OVER (PARTITION BY player_id, season)
)
WINDOW so_far AS (PARTITION BY player_id ORDER BY season)
