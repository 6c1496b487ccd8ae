-- The saved model's score for every user and movie, by brute force.
SELECT user_id, movie_id, list_dot_product(u, v) AS score FROM $usable_users, $usable_movies
