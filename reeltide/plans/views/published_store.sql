-- The store after each user's top three have been packed and upserted.
WITH entries AS (
    SELECT user_id, rec_rank, movie_id || ':' || coalesce(title, '') || ':' || CASE
        WHEN score = 0 OR (abs(score) >= 0.001::FLOAT AND abs(score) < 1e7) THEN score::VARCHAR
        ELSE regexp_replace(
            [
                t FOR t IN [printf('%.' || p || 'E', score::DOUBLE) FOR p IN range(1, 9)]
                IF try_cast(t AS FLOAT) = score
            ][1],
            'E\+?(-?)0?(\d)', 'E\1\2'
        )
    END AS entry
    FROM $top_three LEFT JOIN $catalog USING (movie_id)
),
cells AS (
    SELECT user_id::VARCHAR AS row_key, string_agg(entry, '|' ORDER BY rec_rank) AS packed
    FROM entries GROUP BY ALL
)
SELECT *, if(row_key IN (SELECT row_key FROM rec_store), 'replaced', 'inserted') AS outcome
FROM cells
UNION ALL
SELECT *, 'kept' FROM rec_store ANTI JOIN cells USING (row_key)
