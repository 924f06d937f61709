WITH moves AS (
    SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY processed_at) AS from_team_id
    FROM observations
    QUALIFY from_team_id <> team_id
),
arrivals AS (
    SELECT team_id, season, count(*) AS n, sum(greatest(transfer_value_eur, 0)) AS value
    FROM moves
    GROUP BY ALL
),
departures AS (
    SELECT
        from_team_id AS team_id,
        season,
        count(*) AS n,
        sum(greatest(transfer_value_eur, 0)) AS value
    FROM moves
    GROUP BY ALL
)
SELECT
    team_id,
    season,
    coalesce(arrivals.n, 0) AS moves_in,
    coalesce(departures.n, 0) AS moves_out,
    coalesce(arrivals.value, 0) AS value_in_eur,
    coalesce(departures.value, 0) AS value_out_eur,
    value_in_eur - value_out_eur AS net_value_eur
FROM arrivals
FULL JOIN departures USING (team_id, season)
