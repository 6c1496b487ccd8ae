-- Every delivered catalog line with its status and fields.
SELECT file_name, line_no,
    try_cast(fields[1] AS BIGINT) AS movie_id, fields[2] AS title, fields[3] AS category,
    CASE
        WHEN len(fields) IS DISTINCT FROM 3 THEN 'field_count'
        WHEN movie_id IS NULL OR NOT regexp_full_match(fields[1], '[+-]?\d+') THEN 'bad_id'
        ELSE 'ok'
    END AS status
FROM $csv_lines WHERE source = 'movie_lines' AND line_no > 1
