SELECT
    player_id,
    position_group,
    performance_score,
    if(performance_score IS NULL, NULL, cume_dist() OVER (peers ORDER BY performance_score))
        AS score_percentile,
    (performance_score - avg(performance_score) OVER peers)
        / nullif(stddev_pop(performance_score) OVER peers, 0) AS score_z
FROM current_players
WINDOW peers AS (PARTITION BY position_group, performance_score IS NULL)
