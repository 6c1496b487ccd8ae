-- The rating and catalog lines with their cleaned fields, which are null after an unclosed quote.
SELECT *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        nullif(trim(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ' '), '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM (
    SELECT 'rating_lines' AS source, * FROM rating_lines
    UNION ALL
    SELECT 'movie_lines', * FROM movie_lines
)
