SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, movie_id)::INT AS place,
    movie_id, click_count,
    click_count / sum(click_count) OVER (PARTITION BY window_start) AS click_share
FROM $window_counts QUALIFY place <= 10
