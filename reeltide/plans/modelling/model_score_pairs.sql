SELECT DISTINCT user_id, movie_id, list_dot_product(u, v) AS score
FROM (SELECT user_id, unnest([rec.movie_id FOR rec IN recs]) AS movie_id FROM candidate_lists)
JOIN $usable_users USING (user_id)
JOIN $usable_movies USING (movie_id)
