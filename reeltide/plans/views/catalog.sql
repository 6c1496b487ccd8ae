-- One row per movie, with its smallest non-empty title and category.
SELECT movie_id, min(nullif(title, '')) AS title, min(nullif(category, '')) AS category
FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id
