WITH cast_votes AS $votes,
scored AS (
    SELECT user_id, similar_id AS movie_id, sum(vote * similarity) AS score
    FROM cast_votes JOIN $movie_neighbours USING (movie_id) GROUP BY user_id, similar_id
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT
        AS rec_rank,
    movie_id, score
FROM scored ANTI JOIN cast_votes USING (user_id, movie_id) QUALIFY rec_rank <= 3
