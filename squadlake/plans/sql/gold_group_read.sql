SELECT
    player_id, name, position_group, performance_score, performance_rank, market_tier, processed_at
FROM ranked_snapshots
WHERE position_group = 'Attack'
