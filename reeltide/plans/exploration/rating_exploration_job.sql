SELECT dimension, member, count(*) AS rating_count, avg(rating) AS mean_rating,
    count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
    1 - count(DISTINCT (user_id, movie_id)) / (user_count * movie_count) AS sparsity
FROM (
    SELECT *,
        unnest(['all', 'category', 'movie', 'user']) AS dimension,
        unnest([NULL, category, movie_id::VARCHAR, user_id::VARCHAR]) AS member
    FROM $valid_ratings LEFT JOIN $catalog USING (movie_id)
)
GROUP BY dimension, member
