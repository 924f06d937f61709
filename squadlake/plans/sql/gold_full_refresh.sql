SELECT
    run_number,
    nullif(position_group, '') AS position_group,
    count(*) AS n_rows,
    min(run_rank)::INTEGER AS best_rank,
    min(processed_at) AS first_processed_at
FROM (
    SELECT
        *,
        if(processed_at < TIMESTAMP '2024-07-01', 1, 2) AS run_number,
        dense_rank() OVER (PARTITION BY run_number ORDER BY performance_score DESC NULLS LAST)
            AS run_rank
    FROM snapshots
)
GROUP BY 1, 2
