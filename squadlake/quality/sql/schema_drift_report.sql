WITH objects (origin, id, level, value, known) AS (
    SELECT origin, id, 'top', doc, ['status', 'response', '_ingestion_metadata']
    FROM json_documents
    UNION ALL
    SELECT origin, id, 'group', grp, ['type', 'members']
    FROM json_groups
    UNION ALL
    SELECT origin, id, 'member', member, ['id', 'name', 'age', 'nationality', 'position', 'stats']
    FROM json_members
    UNION ALL
    SELECT origin, id, 'stats', json_extract(member, '$.stats'),
        ['goals', 'assists', 'appearances', 'transfer_value']
    FROM json_members
)
SELECT
    level,
    key_name,
    count(DISTINCT request_id) AS n_calls,
    count(DISTINCT team_id) AS n_teams,
    min(requested_at) AS first_seen,
    max(requested_at) AS last_seen
FROM (SELECT *, unnest(json_keys(value)) AS key_name FROM objects WHERE origin = 'call')
JOIN calls ON id = request_id
WHERE NOT list_contains(known, key_name)
GROUP BY level, key_name
