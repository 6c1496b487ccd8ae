SELECT 'ratings' AS table_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'click_messages', count(*) FROM click_messages
UNION ALL SELECT 'click_log_lines', count(*) FROM click_log_lines
UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
UNION ALL SELECT 'movie_lines', count(*) FROM movie_lines
UNION ALL SELECT 'ranking_history', count(*) FROM ranking_history
UNION ALL SELECT 'rec_store', count(*) FROM rec_store
UNION ALL SELECT 'rec_requests', count(*) FROM rec_requests
UNION ALL SELECT 'candidate_lists', count(*) FROM candidate_lists
UNION ALL SELECT 'user_vectors', count(*) FROM user_vectors
UNION ALL SELECT 'movie_vectors', count(*) FROM movie_vectors
