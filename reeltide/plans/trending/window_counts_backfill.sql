WITH stored AS (
    SELECT DISTINCT window_start, movie_id, click_count FROM $history
    WHERE batch_id = (SELECT max(batch_id) FROM ranking_history)
),
added AS (
    SELECT window_start, movie_id, count(*) AS click_count
    FROM (
        SELECT movie_id,
            time_bucket(INTERVAL 5 SECOND, click_time) - to_seconds(unnest([0, 5])) AS window_start
        FROM $logged_clicks
    )
    GROUP BY ALL
)
SELECT window_start, movie_id,
    coalesce(stored.click_count, 0) AS stored_count,
    coalesce(added.click_count, 0) AS added_count,
    stored_count + added_count AS click_count
FROM stored FULL JOIN added USING (window_start, movie_id)
