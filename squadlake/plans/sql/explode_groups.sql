SELECT
    doc_id,
    group_index,
    grp.type AS position_group,
    coalesce(len(grp.members), 0)::INTEGER AS n_members
FROM nested_groups
