SELECT
    position_group,
    age,
    count(*) AS n_players,
    sum(goals) / greatest(sum(appearances), 1) AS goals_per_game,
    median(transfer_value_eur) FILTER (transfer_value_eur > 0) AS median_value_eur
FROM current_players
GROUP BY position_group, age
