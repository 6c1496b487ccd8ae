SELECT category, count(DISTINCT c.movie_id) AS movie_count,
    count(DISTINCT r.movie_id) AS rated_movies,
    count(rating) AS rating_count, avg(rating) AS mean_rating
FROM $catalog c LEFT JOIN $valid_ratings r ON r.movie_id = c.movie_id GROUP BY ALL
