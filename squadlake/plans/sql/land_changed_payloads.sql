WITH compared AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER in_order AS is_change,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY team_id) AS n_calls
    FROM calls
    WHERE outcome = 'ok'
    WINDOW in_order AS (PARTITION BY team_id ORDER BY requested_at, request_id)
)
SELECT
    request_id,
    team_id,
    requested_at,
    coalesce(lead(place) OVER (PARTITION BY team_id ORDER BY place) - 1, n_calls) - place
        AS n_unchanged
FROM compared
WHERE is_change
