WITH degrees AS (
    SELECT 'user' AS side, count(DISTINCT movie_id) AS degree FROM $valid_ratings GROUP BY user_id
    UNION ALL
    SELECT 'movie', count(DISTINCT user_id) FROM $valid_ratings GROUP BY movie_id
)
SELECT DISTINCT side, degree,
    count(*) OVER (PARTITION BY side, degree) AS member_count,
    count(*) OVER from_top / count(*) OVER whole AS member_share,
    sum(degree) OVER from_top / sum(degree) OVER whole AS pair_share
FROM degrees
WINDOW whole AS (PARTITION BY side), from_top AS (PARTITION BY side ORDER BY degree DESC)
