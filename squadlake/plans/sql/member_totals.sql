SELECT doc_id, count(member_index)::INTEGER AS n_members
FROM squad_documents
LEFT JOIN nested_members USING (doc_id)
GROUP BY doc_id
