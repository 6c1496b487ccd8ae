WITH of_ratings AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS null_id,
        count(*) FILTER (rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5)
            AS bad_rating,
        count(*) FILTER (rated_at IS NULL) AS null_time,
        all_rows - null_id
            - count(DISTINCT (user_id, movie_id)) FILTER (xor(user_id, movie_id) IS NOT NULL)
            AS repeated_pair,
        count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM $catalog)) AS unlisted_movie
    FROM ratings
),
of_movies AS (
    SELECT count(*) AS all_rows,
        count(*) - count(movie_id) AS null_id,
        count(movie_id) - count(DISTINCT movie_id) AS repeated_id,
        count(*) - count(nullif(title, '')) AS no_title,
        count(*) - count(nullif(category, '')) AS no_category,
        count(movie_id)
            FILTER (movie_id NOT IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL))
            AS unrated
    FROM movies
)
SELECT 'ratings' AS source, *
FROM (UNPIVOT of_ratings ON COLUMNS(*) INTO NAME check_name VALUE row_count)
UNION ALL
SELECT 'movies', * FROM (UNPIVOT of_movies ON COLUMNS(*) INTO NAME check_name VALUE row_count)
