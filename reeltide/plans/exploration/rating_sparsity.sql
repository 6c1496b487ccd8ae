WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM $valid_ratings),
sizes AS (
    SELECT 'rated' AS basis, count(DISTINCT movie_id) AS movie_count, count(*) AS pair_count
    FROM pairs
    UNION ALL
    SELECT 'catalog', count(DISTINCT movie_id), count(user_id)
    FROM $catalog LEFT JOIN pairs USING (movie_id)
)
SELECT basis, user_count, movie_count, pair_count,
    1 - pair_count / nullif(user_count * movie_count, 0) AS sparsity
FROM sizes, (SELECT count(DISTINCT user_id) AS user_count FROM pairs)
