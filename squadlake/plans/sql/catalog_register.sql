SELECT 'gold' AS layer, nullif(position_group, '') AS position_group, count(*) AS n_rows
FROM kept_members
GROUP BY 2
UNION ALL
SELECT 'silver', NULL, count(*) FROM kept_members
UNION ALL
SELECT 'bronze', NULL, count(*) FROM squad_documents
