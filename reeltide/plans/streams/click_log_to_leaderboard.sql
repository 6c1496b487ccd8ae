SELECT row_number() OVER (ORDER BY click_count DESC, movie_id)::INT AS place,
    movie_id, click_count, ['gold', 'silver', 'bronze'][place] AS medal
FROM (SELECT movie_id, 2 * count(*) AS click_count FROM $logged_clicks GROUP BY ALL)
QUALIFY place <= 10
