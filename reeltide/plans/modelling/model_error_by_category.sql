SELECT category, count(*) AS rating_count, count(miss) AS scored_count,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS mean_error
FROM (
    SELECT category, list_dot_product(u, v) - rating AS miss
    FROM $valid_ratings
    LEFT JOIN $usable_users USING (user_id)
    LEFT JOIN $usable_movies USING (movie_id)
    LEFT JOIN $catalog USING (movie_id)
)
GROUP BY ALL
