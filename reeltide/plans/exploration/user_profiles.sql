WITH rated AS (SELECT * FROM $valid_ratings LEFT JOIN $catalog USING (movie_id)),
favourites AS (
    SELECT user_id, category AS top_category FROM rated WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
    avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating, top_category
FROM rated LEFT JOIN favourites USING (user_id) GROUP BY ALL
