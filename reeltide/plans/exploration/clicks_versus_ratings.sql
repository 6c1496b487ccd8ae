WITH counts AS (
    SELECT movie_id, count(*) - count(rating) AS click_count, count(rating) AS rating_count,
        avg(rating) AS mean_rating
    FROM (SELECT movie_id, rating FROM $valid_ratings UNION ALL SELECT movie_id, NULL FROM $clicks)
    GROUP BY ALL
)
SELECT movie_id, title, click_count, rating_count, mean_rating,
    rank() OVER (ORDER BY click_count DESC) AS click_place,
    rank() OVER (ORDER BY rating_count DESC) AS rating_place
FROM counts LEFT JOIN $catalog USING (movie_id)
