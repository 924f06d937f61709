WITH RECURSIVE spellings AS (
    SELECT DISTINCT
        player_id,
        team_id,
        trim(regexp_replace(lower(strip_accents(name)), ' +', ' ', 'g'), ' ') AS folded
    FROM snapshots
),
links AS (
    SELECT DISTINCT a.player_id AS one, b.player_id AS other
    FROM spellings a
    JOIN spellings b USING (team_id, folded)
    WHERE folded <> ''
),
reached (player_id, via) AS (
    SELECT player_id, player_id FROM spellings
    UNION
    SELECT player_id, other FROM reached JOIN links ON via = one
)
SELECT player_id, min(via) AS person_id, count(DISTINCT via) AS n_ids
FROM reached
GROUP BY player_id
