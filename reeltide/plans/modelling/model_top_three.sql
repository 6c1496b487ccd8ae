SELECT user_id, rec_rank, movie_id, title, score
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rec_rank
    FROM $all_scores SEMI JOIN ratings USING (user_id) QUALIFY rec_rank <= 3
)
LEFT JOIN $catalog USING (movie_id)
