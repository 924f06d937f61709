WITH RECURSIVE walk (file_id, path, value, kind) AS (
    SELECT id, NULL::VARCHAR, doc, 'OBJECT'
    FROM json_documents
    WHERE origin = 'file' AND json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT
        file_id,
        if(kind = 'OBJECT', concat_ws('.', container.path, child.key), container.path || '[]'),
        child.value,
        child.type
    FROM (SELECT * FROM walk WHERE kind IN ('OBJECT', 'ARRAY')) container,
        LATERAL json_each(container.value) child
)
SELECT
    path,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_values,
    count(DISTINCT file_id) AS n_files
FROM walk
WHERE path IS NOT NULL
GROUP BY 1, 2
