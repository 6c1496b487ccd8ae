-- The good lines of the click logs.
SELECT * FROM (
    SELECT file_name, line_no,
        try_cast(split_part(line_text, ',', 1) AS BIGINT) AS movie_id,
        try_cast(trim(split_part(line_text, ',', 2)) AS TIMESTAMP) AS click_time
    FROM click_log_lines
    WHERE line_no > 1 AND regexp_full_match(
        line_text, ' *[+-]?\d+ *, *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
    )
)
WHERE movie_id IS NOT NULL AND click_time IS NOT NULL
