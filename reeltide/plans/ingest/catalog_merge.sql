WITH delivered AS (
    SELECT movie_id, title, category FROM $checked_catalog_lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'replaced', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT *, 'kept' FROM $catalog ANTI JOIN delivered USING (movie_id)
