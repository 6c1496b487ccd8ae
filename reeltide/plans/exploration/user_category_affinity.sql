WITH rated AS (
    SELECT *,
        count(*) OVER (PARTITION BY user_id) AS user_ratings,
        avg(rating) OVER (PARTITION BY user_id) AS user_mean,
        count(*) OVER (PARTITION BY category) / count(*) OVER () AS usual_share
    FROM $valid_ratings JOIN $catalog USING (movie_id) WHERE category IS NOT NULL
)
SELECT user_id, category, count(*) AS rating_count, avg(rating) AS mean_rating,
    rating_count / any_value(user_ratings) AS rating_share,
    rating_share / any_value(usual_share) AS lift,
    mean_rating - any_value(user_mean) AS mean_gap
FROM rated GROUP BY user_id, category
