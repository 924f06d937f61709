SELECT
    id AS file_id,
    group_index,
    CASE
        WHEN json_type(grp) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(grp, '$.members') IS NULL THEN 'members_absent'
        WHEN json_type(grp, '$.members') = 'NULL' THEN 'members_null'
        WHEN json_type(grp, '$.members') <> 'ARRAY' THEN 'members_not_array'
        WHEN json_array_length(grp, '$.members') = 0 THEN 'members_empty'
        WHEN list_distinct(json_type(grp, '$.members[*]')) <> ['OBJECT'] THEN 'member_not_object'
    END AS problem,
    reason IS NULL AS file_passes
FROM json_groups
JOIN json_shapes USING (origin, id)
WHERE origin = 'file' AND problem IS NOT NULL
