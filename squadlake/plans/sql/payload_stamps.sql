-- Everything but the document itself, whose spelling is free.
SELECT
    request_id,
    json_exists(doc, '$._ingestion_metadata') AS was_stamped,
    CASE
        WHEN NOT was_stamped
            THEN replace(strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
        WHEN json_type(stamp, '$.ingested_at') = 'VARCHAR' THEN stamp ->> 'ingested_at'
    END AS ingested_at,
    CASE
        WHEN NOT was_stamped THEN source
        WHEN json_type(stamp, '$.source') = 'VARCHAR' THEN stamp ->> 'source'
    END AS source,
    CASE
        WHEN NOT was_stamped THEN team_id
        WHEN json_type(stamp, '$.team_id') LIKE '%BIGINT'
            THEN TRY_CAST(stamp ->> 'team_id' AS BIGINT)
    END AS team_id
FROM (SELECT *, json_extract(doc, '$._ingestion_metadata') AS stamp FROM calls)
WHERE outcome = 'ok'
