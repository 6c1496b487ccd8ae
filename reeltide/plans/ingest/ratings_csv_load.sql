SELECT file_name, line_no, status, user_id, movie_id, rating, rated_at
FROM $checked_rating_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM $checked_rating_lines WHERE status <> 'ok'
