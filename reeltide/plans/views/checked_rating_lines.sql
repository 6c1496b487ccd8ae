-- Every delivered rating line with its status and fields.
SELECT file_name, line_no,
    try_cast(fields[1] AS BIGINT) AS user_id,
    try_cast(fields[2] AS BIGINT) AS movie_id,
    try_cast(fields[3] AS DOUBLE) AS rating,
    try_cast(fields[4] AS BIGINT) AS rated_at,
    CASE
        WHEN len(fields) IS DISTINCT FROM 4 THEN 'field_count'
        WHEN user_id IS NULL OR movie_id IS NULL
            OR NOT regexp_full_match(fields[1] || ' ' || fields[2], '[+-]?\d+ [+-]?\d+')
            THEN 'bad_id'
        WHEN rating IS NULL OR rating NOT BETWEEN 0.5 AND 5
            OR NOT regexp_full_match(fields[3], '[+-]?[\d.]+') THEN 'bad_rating'
        WHEN fields[4] IS NOT NULL
            AND (rated_at IS NULL OR NOT regexp_full_match(fields[4], '[+-]?\d+')) THEN 'bad_time'
        ELSE 'ok'
    END AS status
FROM $csv_lines WHERE source = 'rating_lines' AND line_no > 1
