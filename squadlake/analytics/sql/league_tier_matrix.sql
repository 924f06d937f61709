SELECT
    league,
    count(*) FILTER (market_tier = 'Classe Mondiale') AS classe_mondiale,
    count(*) FILTER (market_tier = 'Haut Niveau') AS haut_niveau,
    count(*) FILTER (market_tier = 'Standard') AS standard,
    count(*) FILTER (market_tier = 'Rotation') AS rotation,
    sum(greatest(transfer_value_eur, 0))
        / nullif(sum(sum(greatest(transfer_value_eur, 0))) OVER (), 0) AS value_share
FROM current_players
LEFT JOIN teams USING (team_id)
GROUP BY league
