-- Definitions (DuckDB) that the statements in the sql folders build on. Times are plain UTC.
WITH snapshots AS (
    SELECT
        * REPLACE (
            make_timestamp(epoch_us(processed_at)) AS processed_at,
            make_timestamp(epoch_us(loaded_at)) AS loaded_at
        ),
        year(make_timestamp(epoch_us(processed_at)) - INTERVAL 6 MONTH)::INTEGER AS season,
        TRY_CAST(goals::BIGINT + assists AS INTEGER) AS performance_score,
        CASE
            WHEN transfer_value_eur >= 1e8 THEN 'Classe Mondiale'
            WHEN transfer_value_eur >= 5e7 THEN 'Haut Niveau'
            WHEN transfer_value_eur >= 1e7 THEN 'Standard'
            ELSE 'Rotation'
        END AS market_tier
    FROM player_snapshots
),
ranked_snapshots AS (
    SELECT
        *,
        (dense_rank() OVER (ORDER BY performance_score DESC NULLS LAST))::INTEGER
            AS performance_rank
    FROM snapshots
),
observations AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY player_id, processed_at ORDER BY row_id DESC) = 1
),
current_players AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY processed_at DESC, row_id DESC) = 1
),
calls AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at),
        TRY_CAST(body AS JSON) AS doc,
        CASE
            WHEN error = 'timeout' THEN 'timeout'
            WHEN error IS NOT NULL OR status_code IS NULL THEN 'connection_error'
            WHEN status_code = 403 THEN 'forbidden'
            WHEN status_code = 404 THEN 'not_found'
            WHEN status_code >= 400 THEN 'http_error'
            WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN 'ok'
            ELSE 'bad_body'
        END AS outcome
    FROM (SELECT DISTINCT * FROM api_responses)
),
nested_groups AS (
    SELECT
        doc_id,
        (generate_subscripts(response.list.squad, 1) - 1)::INTEGER AS group_index,
        unnest(response.list.squad) AS grp
    FROM squad_documents
),
nested_members AS (
    SELECT
        doc_id,
        group_index,
        grp.type AS position_group,
        (generate_subscripts(grp.members, 1) - 1)::INTEGER AS member_index,
        unnest(grp.members) AS member
    FROM nested_groups
),
typed_members AS (
    SELECT
        doc_id,
        group_index,
        member_index,
        member.id AS player_id,
        member.name AS name,
        TRY_CAST(member.age AS INTEGER) AS age,
        member.nationality AS nationality,
        member.position AS position,
        position_group,
        TRY_CAST(member.stats.goals AS INTEGER) AS goals,
        TRY_CAST(member.stats.assists AS INTEGER) AS assists,
        TRY_CAST(member.stats.appearances AS INTEGER) AS appearances,
        coalesce(member.stats.transfer_value, 0) AS transfer_value_eur
    FROM nested_members
),
kept_members AS (
    SELECT * FROM typed_members
    WHERE player_id IS NOT NULL AND name IS NOT NULL AND goals >= 0 AND appearances >= 0
),
-- Landed files and successful calls alike, told apart by origin.
json_documents AS (
    SELECT *, json_extract(doc, '$.response.list.squad') AS squad,
        json_type(doc, '$.response.list.squad') AS squad_type
    FROM (
        SELECT 'file' AS origin, file_id AS id, TRY_CAST(content AS JSON) AS doc FROM landed_files
        UNION ALL
        SELECT 'call', request_id, doc FROM calls WHERE outcome = 'ok'
    )
),
json_groups AS (
    SELECT
        origin,
        id,
        (generate_subscripts(json_extract(squad, '$[*]'), 1) - 1)::INTEGER AS group_index,
        unnest(json_extract(squad, '$[*]')) AS grp
    FROM json_documents
    WHERE squad_type = 'ARRAY'
),
json_members AS (
    SELECT
        origin,
        id,
        group_index,
        json_extract_string(grp, '$.type') AS position_group,
        (generate_subscripts(json_extract(grp, '$.members[*]'), 1) - 1)::INTEGER AS member_index,
        unnest(json_extract(grp, '$.members[*]')) AS member
    FROM json_groups
    WHERE json_type(grp, '$.members') = 'ARRAY'
),
json_shapes AS (
    SELECT
        d.*,
        CASE
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN squad_type IS NULL THEN 'missing_path'
            WHEN squad_type <> 'ARRAY' OR json_array_length(squad) = 0 THEN 'no_groups'
            WHEN json_type(squad, '$[0]') <> 'OBJECT' THEN 'bad_first_group'
            WHEN json_type(squad, '$[0].members') <> 'ARRAY' THEN 'bad_members'
        END AS reason,
        (SELECT count(*) FROM json_members m WHERE m.origin = d.origin AND m.id = d.id)::INTEGER
            AS n_members
    FROM json_documents d
),
-- One row per member and numeric field; whole is its integer part as text.
json_numbers AS (
    SELECT
        * EXCLUDE (member),
        json_type(member, path) AS kind,
        CASE
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(member, path)
            WHEN kind = 'VARCHAR'
                AND regexp_full_match(json_extract_string(member, path), ' *[+-]?\d+(\.\d+)? *')
                THEN trim(json_extract_string(member, path))
        END AS digits,
        CASE
            WHEN kind = 'DOUBLE' THEN printf('%.0f', trunc(digits::DOUBLE))
            ELSE regexp_replace(digits, '\..*', '')
        END AS whole
    FROM (
        SELECT *, unnest([
            '$.id', '$.age', '$.stats.goals', '$.stats.assists', '$.stats.appearances',
            '$.stats.transfer_value'
        ]) AS path
        FROM json_members
        WHERE json_type(member) = 'OBJECT'
    )
),
json_players AS (
    SELECT
        origin, id, group_index, member_index, player_id,
        json_extract_string(member, '$.name') AS name,
        age,
        json_extract_string(member, '$.nationality') AS nationality,
        json_extract_string(member, '$.position') AS position,
        position_group, goals, assists, appearances, transfer_value_eur
    FROM json_members
    JOIN (
        SELECT
            origin, id, group_index, member_index,
            TRY_CAST(max(whole) FILTER (path = '$.id') AS BIGINT) AS player_id,
            TRY_CAST(max(whole) FILTER (path = '$.age') AS INTEGER) AS age,
            TRY_CAST(max(whole) FILTER (path = '$.stats.goals') AS INTEGER) AS goals,
            TRY_CAST(max(whole) FILTER (path = '$.stats.assists') AS INTEGER) AS assists,
            TRY_CAST(max(whole) FILTER (path = '$.stats.appearances') AS INTEGER) AS appearances,
            coalesce((max(digits) FILTER (path = '$.stats.transfer_value'))::DOUBLE, 0)
                AS transfer_value_eur
        FROM json_numbers
        GROUP BY origin, id, group_index, member_index
    ) USING (origin, id, group_index, member_index)
)
