SELECT row_number() OVER (ORDER BY click_count DESC, movie_id)::INT AS place,
    movie_id, click_count, ['gold', 'silver', 'bronze'][place] AS medal, '电影' || movie_id AS label
FROM (SELECT movie_id, sum(click_count)::BIGINT AS click_count FROM ranking_history GROUP BY ALL)
QUALIFY place <= 10
