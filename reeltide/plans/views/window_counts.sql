-- The topic's clicks per window and movie.
SELECT window_start, window_end, movie_id, count(*) AS click_count
FROM $windowed_clicks GROUP BY ALL
