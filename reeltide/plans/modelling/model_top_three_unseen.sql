SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rec_rank,
    movie_id, score
FROM $all_scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rec_rank <= 3
