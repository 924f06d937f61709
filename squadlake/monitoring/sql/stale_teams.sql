WITH dated AS (
    SELECT *, max(requested_at) FILTER (outcome = 'ok') OVER (PARTITION BY team_id) AS ok_at
    FROM calls
)
SELECT
    team_id,
    team_name,
    max(ok_at) AS last_ok_at,
    max(requested_at) AS last_call_at,
    count(request_id) FILTER (ok_at IS NULL OR requested_at > ok_at) AS n_failed_since
FROM teams
LEFT JOIN dated USING (team_id)
GROUP BY team_id, team_name
HAVING last_ok_at IS NULL OR last_ok_at < (SELECT max(requested_at) FROM calls) - INTERVAL 180 DAY
