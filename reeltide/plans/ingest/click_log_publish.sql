SELECT file_name, line_no,
    '{"movieId":' || movie_id || ',"timestamp":"' || click_time || '"}' AS message
FROM $logged_clicks
