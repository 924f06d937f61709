SELECT
    requested_at::DATE AS call_date,
    count(*) AS n_calls,
    count(DISTINCT team_id) AS n_teams,
    count(*) FILTER (outcome = 'ok') AS n_ok,
    count(*) FILTER (error IS NULL AND status_code = 403) AS n_forbidden,
    count(*) FILTER (error = 'timeout') AS n_timeout,
    n_ok / n_calls AS ok_share,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100]
        AS p95_elapsed_ms
FROM calls
GROUP BY 1
