WITH liked AS (
    SELECT user_id, list(DISTINCT movie_id) AS movies FROM $delivered_ratings
    WHERE rating >= 4 GROUP BY ALL
),
judged AS (
    SELECT user_id, len(movies) AS liked_count,
        count(*) FILTER (list_contains(movies, movie_id))::INT AS hits,
        sum(if(list_contains(movies, movie_id), 1 / log2(rec_rank + 1), 0)) AS gain
    FROM $top_three JOIN liked USING (user_id) GROUP BY ALL
)
SELECT user_id, liked_count, hits, hits / 3 AS precision_at_3, hits / liked_count AS recall_at_3,
    gain / list_sum([1 / log2(r + 2) FOR r IN range(least(3, liked_count))]) AS ndcg_at_3
FROM judged
