WITH candidates AS (
    SELECT player_id, name, position_group, age, transfer_value_eur, performance_score
    FROM current_players
    WHERE performance_score IS NOT NULL AND age > 0 AND transfer_value_eur > 0
)
SELECT * FROM candidates c
ANTI JOIN candidates rival
    ON rival.position_group IS NOT DISTINCT FROM c.position_group
    AND rival.performance_score >= c.performance_score
    AND rival.transfer_value_eur <= c.transfer_value_eur
    AND rival.age <= c.age
    AND (rival.performance_score, rival.transfer_value_eur, rival.age)
        <> (c.performance_score, c.transfer_value_eur, c.age)
