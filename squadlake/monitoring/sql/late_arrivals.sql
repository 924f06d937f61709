SELECT
    date_trunc('month', processed_at)::DATE AS month_start,
    count(*) AS n_rows,
    count(*) FILTER (loaded_at > processed_at + INTERVAL 24 HOUR) AS n_late,
    quantile_disc(hours, 0.5) AS p50_hours,
    quantile_disc(hours, 0.95) AS p95_hours,
    quantile_disc(hours, 0.99) AS p99_hours,
    max(hours) AS max_hours
FROM (
    SELECT *, ceil((epoch_us(loaded_at) - epoch_us(processed_at)) / 3.6e9)::BIGINT AS hours
    FROM snapshots
)
GROUP BY 1
