SELECT
    grouping(position_group, market_tier, nationality)::INTEGER AS rolled_up,
    position_group,
    market_tier,
    nationality,
    count(*) AS nb_joueurs,
    sum(goals)::BIGINT AS total_buts,
    sum(assists)::BIGINT AS total_passes,
    round(avg(transfer_value_eur)) AS valeur_moy_eur
FROM current_players
GROUP BY CUBE (position_group, market_tier, nationality)
HAVING count(*) > 0
