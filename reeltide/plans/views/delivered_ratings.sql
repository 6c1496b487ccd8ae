-- The good lines of the ratings delivery.
SELECT user_id, movie_id, rating, rated_at FROM $checked_rating_lines WHERE status = 'ok'
