SELECT
    doc_id,
    group_index,
    member_index,
    member.id AS player_id,
    member.name AS name,
    CASE
        WHEN member IS NULL THEN 'null_member'
        WHEN member.id IS NULL THEN 'no_id'
        WHEN member.name IS NULL THEN 'no_name'
        WHEN member.stats IS NULL THEN 'no_stats'
        WHEN coalesce(member.stats.goals, -1) NOT BETWEEN 0 AND 2147483647 THEN 'bad_goals'
        ELSE 'bad_appearances'
    END AS reason
FROM nested_members
ANTI JOIN kept_members USING (doc_id, group_index, member_index)
