SELECT
    request_id,
    team_id,
    outcome,
    CASE
        WHEN outcome = 'ok' AND json_type(doc, '$.status') = 'VARCHAR'
            THEN json_extract_string(doc, '$.status')
    END AS api_status
FROM calls
