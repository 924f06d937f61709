SELECT
    player_id, name, age, nationality, position, position_group,
    goals, assists, appearances, transfer_value_eur,
    performance_score,
    sign(goals) * ((1000 * abs(goals::BIGINT) // greatest(appearances, 1) + 5) // 10)
        / 100 AS goals_per_game,
    sign(assists) * ((1000 * abs(assists::BIGINT) // greatest(appearances, 1) + 5) // 10)
        / 100 AS assists_per_game,
    performance_rank,
    market_tier,
    processed_at
FROM (SELECT * REPLACE (nullif(position_group, '') AS position_group) FROM ranked_snapshots)
