SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, movie_id, count(*) AS click_count
FROM (
    SELECT movie_id,
        time_bucket(INTERVAL 15 MINUTE, click_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM $clicks
)
GROUP BY ALL
