SELECT *, row_number() OVER (ORDER BY click_count DESC, window_start, movie_id) AS place
FROM $window_counts
