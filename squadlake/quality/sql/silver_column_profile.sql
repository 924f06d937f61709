WITH cells (column_name, value, size) AS (
    SELECT 'player_id', player_id::VARCHAR, player_id::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'name', name, length(name)::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'age', age::VARCHAR, age::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'nationality', nationality, length(nationality)::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'position', position, length(position)::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'position_group', position_group, length(position_group)::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'goals', goals::VARCHAR, goals::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'assists', assists::VARCHAR, assists::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'appearances', appearances::VARCHAR, appearances::DOUBLE FROM snapshots
    UNION ALL
    SELECT 'transfer_value_eur', transfer_value_eur::VARCHAR, transfer_value_eur::DOUBLE
    FROM snapshots
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct,
    min(size) AS min_value,
    max(size) AS max_value,
    avg(size) AS mean_value
FROM cells
GROUP BY column_name
