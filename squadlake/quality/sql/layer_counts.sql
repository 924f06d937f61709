SELECT
    _ingestion_metadata.team_id AS team_id,
    count(*) AS n_documents,
    sum((SELECT count(*) FROM nested_groups g WHERE g.doc_id = d.doc_id))::BIGINT AS n_groups,
    sum((SELECT count(*) FROM nested_members m WHERE m.doc_id = d.doc_id))::BIGINT AS n_members,
    sum((SELECT count(*) FROM kept_members k WHERE k.doc_id = d.doc_id))::BIGINT AS n_kept,
    sum((
        SELECT count(*) FROM nested_members m
        ANTI JOIN kept_members USING (doc_id, group_index, member_index)
        WHERE m.doc_id = d.doc_id
    ))::BIGINT AS n_dropped
FROM squad_documents d
GROUP BY 1
