WITH votes AS (
    SELECT * FROM $valid_ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
    ) = 1
),
scored AS (
    SELECT movie_id, count(*) AS vote_count,
        (sum(rating) + 10 * (SELECT avg(rating) FROM votes)) / (count(*) + 10) AS damped_mean
    FROM votes GROUP BY movie_id
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY round(damped_mean, 9) DESC, movie_id)::INT
        AS place,
    movie_id, title, vote_count, damped_mean
FROM scored JOIN $catalog USING (movie_id) WHERE category IS NOT NULL QUALIFY place <= 10
