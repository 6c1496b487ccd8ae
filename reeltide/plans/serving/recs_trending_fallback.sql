WITH personal AS $top_three,
users AS (
    SELECT user_id FROM ratings WHERE user_id IS NOT NULL UNION SELECT user_id FROM candidate_lists
),
fillers AS (
    SELECT * FROM (FROM users, (SELECT movie_id, count(*) AS clicks FROM $clicks GROUP BY ALL))
    ANTI JOIN ratings USING (user_id, movie_id)
    ANTI JOIN personal USING (user_id, movie_id)
),
offers AS (
    SELECT user_id, movie_id, 'personal' AS source, rec_rank AS position FROM personal
    UNION ALL
    SELECT user_id, movie_id, 'trending', -clicks FROM fillers
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY source, position, movie_id)::INT AS rec_rank,
    movie_id, source
FROM offers QUALIFY rec_rank <= 3
