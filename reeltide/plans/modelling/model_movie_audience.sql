SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS place,
    user_id, score
FROM $all_scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 10
