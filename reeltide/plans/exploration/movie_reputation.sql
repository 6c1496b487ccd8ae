SELECT movie_id, title, count(rating) AS rating_count, count(DISTINCT user_id) AS rater_count,
    avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
    stddev_pop(rating) AS rating_spread
FROM $catalog LEFT JOIN $valid_ratings USING (movie_id) GROUP BY ALL
