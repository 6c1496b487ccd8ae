SELECT window_start, window_end, movie_id,
    count(*) FILTER (arrived_at < TIMESTAMP '2025-03-13') AS count_at_stop, count(*) AS click_count
FROM $windowed_clicks GROUP BY ALL
