SELECT
    (row_number() OVER (
        ORDER BY performance_rank, player_id, name, position_group NULLS FIRST, goals,
            assists NULLS FIRST, market_tier
    ))::INTEGER AS place,
    name, position_group, goals, assists, performance_score, market_tier
FROM (SELECT * REPLACE (nullif(position_group, '') AS position_group) FROM ranked_snapshots)
QUALIFY place <= 15
