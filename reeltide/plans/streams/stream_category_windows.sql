SELECT window_start, window_end, category, count(*) AS click_count
FROM $windowed_clicks LEFT JOIN $catalog USING (movie_id) GROUP BY ALL
