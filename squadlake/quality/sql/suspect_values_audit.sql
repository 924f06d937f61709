SELECT DISTINCT row_id, issue, team_id, player_id
FROM (
    SELECT *, unnest([
        if(trim(name, ' ') = '', 'blank_name', NULL),
        if(age < 0, 'negative_age', NULL),
        if(assists < 0, 'negative_assists', NULL),
        if(transfer_value_eur < 0, 'negative_value', NULL),
        if(assists IS NULL, 'unknown_assists', NULL),
        if(transfer_value_eur = 0, 'unknown_value', NULL),
        if(appearances = 0 AND (goals > 0 OR assists > 0), 'scored_without_playing', NULL)
    ]) AS issue
    FROM snapshots
)
WHERE issue IS NOT NULL
