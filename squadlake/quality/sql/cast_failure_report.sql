SELECT
    split_part(path, '.', -1) AS field,
    CASE
        WHEN kind IS NULL THEN 'absent'
        WHEN kind = 'NULL' THEN 'null'
        WHEN digits IS NULL THEN 'unreadable'
        WHEN path = '$.id' AND TRY_CAST(whole AS BIGINT) IS NULL THEN 'out_of_range'
        WHEN path NOT IN ('$.id', '$.stats.transfer_value') AND TRY_CAST(whole AS INTEGER) IS NULL
            THEN 'out_of_range'
        WHEN path <> '$.stats.transfer_value' AND digits::DOUBLE <> whole::DOUBLE THEN 'truncated'
        WHEN kind = 'VARCHAR' THEN 'from_text'
        ELSE 'clean'
    END AS outcome,
    count(*) AS n_values
FROM json_numbers
WHERE origin = 'file'
GROUP BY ALL
