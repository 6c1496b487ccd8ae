-- Each user's three best candidates.
SELECT user_id, movie_id, score,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rec_rank
FROM (
    SELECT user_id, rec.movie_id, max(rec.score) AS score
    FROM (SELECT user_id, unnest(recs) AS rec FROM candidate_lists)
    WHERE rec.movie_id IS NOT NULL AND isfinite(rec.score)
    GROUP BY ALL
)
QUALIFY rec_rank <= 3
