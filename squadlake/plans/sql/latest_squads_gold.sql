WITH newest AS (
    SELECT
        doc_id,
        _ingestion_metadata.team_id AS team_id,
        TRY_CAST(_ingestion_metadata.ingested_at AS TIMESTAMP) AS fetched_at
    FROM squad_documents
    WHERE team_id IS NOT NULL
        AND fetched_at IS NOT NULL
        AND response.list.squad[1] IS NOT NULL
        AND regexp_full_match(
            _ingestion_metadata.ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z'
        )
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT
    team_id,
    doc_id,
    player_id,
    name,
    TRY_CAST(goals::BIGINT + assists AS INTEGER) AS performance_score,
    (dense_rank() OVER (ORDER BY performance_score DESC NULLS LAST))::INTEGER AS performance_rank,
    (dense_rank() OVER (PARTITION BY team_id ORDER BY performance_score DESC NULLS LAST))::INTEGER
        AS squad_rank
FROM kept_members
JOIN newest USING (doc_id)
