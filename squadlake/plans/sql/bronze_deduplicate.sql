SELECT
    first(doc_id ORDER BY loaded_at, doc_id) AS doc_id,
    make_timestamp(epoch_us(min(loaded_at))) AS loaded_at,
    any_value(_ingestion_metadata.team_id) AS team_id,
    count(*) AS n_copies
FROM squad_documents
GROUP BY to_json(_ingestion_metadata), status, to_json(response)
