WITH boards AS (
    SELECT *,
        row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, movie_id)::INT AS place
    FROM (
        SELECT batch_id, movie_id, sum(click_count)::BIGINT AS total
        FROM (SELECT DISTINCT * FROM ranking_history) GROUP BY ALL
    )
    QUALIFY place <= 10
),
earlier AS (
    SELECT (SELECT min(n.batch_id) FROM boards n WHERE n.batch_id > b.batch_id) AS batch_id,
        place, movie_id AS previous_movie_id, total AS previous_count
    FROM boards b
)
SELECT batch_id, place, movie_id, total AS click_count, previous_movie_id, previous_count,
    movie_id IS DISTINCT FROM previous_movie_id OR total IS DISTINCT FROM previous_count AS changed
FROM boards FULL JOIN earlier USING (batch_id, place)
WHERE batch_id IS NOT NULL
