WITH newest AS (
    SELECT * FROM snapshots
    QUALIFY processed_at = max(processed_at) OVER (PARTITION BY team_id)
        AND row_number() OVER (
            PARTITION BY team_id, processed_at, player_id ORDER BY row_id DESC
        ) = 1
)
SELECT
    team_id,
    team_name,
    league,
    count(player_id) AS n_players,
    sum(goals)::BIGINT AS total_goals,
    sum(assists)::BIGINT AS total_assists,
    sum(transfer_value_eur) AS total_value_eur,
    avg(age) AS mean_age,
    first(player_id ORDER BY goals::BIGINT + assists DESC NULLS LAST, player_id) AS top_player_id,
    (dense_rank() OVER (
        PARTITION BY league ORDER BY round(sum(transfer_value_eur), 2) DESC NULLS LAST
    ))::INTEGER AS league_rank
FROM teams
LEFT JOIN newest USING (team_id)
GROUP BY team_id, team_name, league
