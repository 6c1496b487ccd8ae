SELECT movie_id, count(*) AS rater_count, avg(rating) AS mean_rating
FROM (
    SELECT * FROM $delivered_ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
    ) = 1
)
GROUP BY ALL
