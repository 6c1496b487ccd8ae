SELECT row_number() OVER (ORDER BY click_count DESC, movie_id)::INT AS place,
    movie_id, click_count, ['gold', 'silver', 'bronze'][place] AS medal, title
FROM (SELECT movie_id, count(*) AS click_count FROM $windowed_clicks GROUP BY ALL)
LEFT JOIN $catalog USING (movie_id)
QUALIFY place <= 10
