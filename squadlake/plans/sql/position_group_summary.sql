SELECT
    (row_number() OVER (ORDER BY position_group NULLS FIRST))::INTEGER AS place,
    position_group,
    count(*) AS nb_joueurs,
    sum(goals)::BIGINT AS total_buts,
    sum(assists)::BIGINT AS total_passes,
    round(avg(transfer_value_eur)) AS valeur_moy_eur
FROM snapshots
GROUP BY position_group
