SELECT user_id, entry_no, rec.movie_id, title, rec.score
FROM (
    SELECT user_id, generate_subscripts(recs, 1)::INT AS entry_no, unnest(recs) AS rec
    FROM candidate_lists
)
LEFT JOIN movies ON movies.movie_id = rec.movie_id
