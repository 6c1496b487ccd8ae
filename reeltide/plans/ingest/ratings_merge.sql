SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS versions
FROM (
    SELECT *, 'history' AS source FROM $valid_ratings
    UNION ALL
    SELECT *, 'delivery' FROM $delivered_ratings
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, source, rating DESC
) = 1
