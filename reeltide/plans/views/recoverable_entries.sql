-- The store's entries with an id before the first colon and a finite score after the last.
WITH entries AS (
    SELECT row_key,
        generate_subscripts(string_split(packed, '|'), 1)::INT AS entry_no,
        string_split(rtrim(unnest(string_split(packed, '|')), ':'), ':') AS fields
    FROM rec_store
)
SELECT row_key, entry_no,
    try_cast(fields[1] AS BIGINT) AS movie_id,
    try_cast(fields[-1] AS DOUBLE) AS score,
    array_to_string(fields[2:-2], ':') AS stored_title,
    trim(fields[-1]) AS score_text
FROM entries
WHERE len(fields) >= 3 AND movie_id IS NOT NULL AND isfinite(score)
    AND regexp_full_match(fields[1], ' *[+-]?\d+ *')
    AND regexp_full_match(fields[-1], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
