-- Each user's mean valid rating of each movie.
SELECT user_id, movie_id, avg(rating) AS vote FROM $valid_ratings GROUP BY ALL
