SELECT file_name, line_no, status, movie_id, title, category
FROM $checked_catalog_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM $checked_catalog_lines WHERE status <> 'ok'
