-- Ratings with both ids and a rating on the scale.
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating BETWEEN 0.5 AND 5
