WITH placed AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        lead(requested_at) OVER in_order AS next_at
    FROM calls
    WINDOW in_order AS (PARTITION BY team_id ORDER BY requested_at, request_id)
),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY team_id ORDER BY place) AS stretch
    FROM placed
    WHERE outcome <> 'ok'
)
SELECT
    first(request_id ORDER BY place) AS first_request_id,
    team_id,
    min(requested_at) AS started_at,
    max(requested_at) AS last_failed_at,
    count(*) AS n_failed,
    last(next_at ORDER BY place) AS recovered_at
FROM failures
GROUP BY team_id, stretch
