WITH RECURSIVE spells AS (
    SELECT DISTINCT team_id, player_id FROM snapshots
),
links AS (
    SELECT DISTINCT a.team_id AS one, b.team_id AS other
    FROM spells a
    JOIN spells b USING (player_id)
),
reached (team_id, via) AS (
    SELECT one, other FROM links
    UNION
    SELECT team_id, other FROM reached JOIN links ON via = one
)
SELECT
    team_id,
    min(via) AS market_id,
    count(DISTINCT via) AS n_teams,
    (SELECT count(*) FROM links WHERE one = team_id AND other <> team_id) AS n_partners
FROM reached
GROUP BY team_id
