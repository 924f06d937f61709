SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM (SELECT DISTINCT row_id, position_group, market_tier, player_id, name FROM snapshots)
WINDOW stratum AS (PARTITION BY position_group, market_tier)
QUALIFY row_number() OVER (stratum ORDER BY sha256('42:' || row_id)) <= 20
