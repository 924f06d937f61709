SELECT
    (row_number() OVER (ORDER BY performance_score DESC NULLS LAST, player_id, row_id))::INTEGER
        AS place,
    name, position_group, goals, assists, performance_score, market_tier
FROM snapshots
QUALIFY place <= 10
