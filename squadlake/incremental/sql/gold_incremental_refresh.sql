WITH earlier_players AS (
    SELECT * FROM snapshots
    WHERE loaded_at < TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY processed_at DESC, row_id DESC) = 1
),
earlier AS (
    SELECT *, (dense_rank() OVER (ORDER BY performance_score DESC NULLS LAST))::INTEGER AS place
    FROM earlier_players
),
later AS (
    SELECT *, (dense_rank() OVER (ORDER BY performance_score DESC NULLS LAST))::INTEGER AS place
    FROM current_players
)
SELECT
    player_id,
    CASE
        WHEN e.row_id IS NULL THEN 'insert'
        WHEN (e.team_id, e.goals, e.assists, e.appearances, e.transfer_value_eur) IS DISTINCT FROM
            (l.team_id, l.goals, l.assists, l.appearances, l.transfer_value_eur) THEN 'update'
        WHEN e.place <> l.place THEN 'rerank'
    END AS change_type,
    e.performance_score AS old_score,
    e.place AS old_rank,
    l.performance_score,
    l.place AS performance_rank
FROM later l
LEFT JOIN earlier e USING (player_id)
WHERE change_type IS NOT NULL
