WITH recs AS $top_three, rated AS $valid_ratings, listed AS $catalog
SELECT count(*) AS rec_count,
    count(DISTINCT user_id) AS users_served,
    count(DISTINCT movie_id) AS movies_used,
    (SELECT count(*) FROM recs ANTI JOIN listed USING (movie_id)) AS unlisted_recs,
    (SELECT count(*) FROM recs SEMI JOIN rated USING (user_id, movie_id)) AS already_rated,
    (SELECT count(DISTINCT user_id) FROM rated) AS active_users,
    (SELECT count(DISTINCT user_id) FROM rated ANTI JOIN recs USING (user_id)) AS active_unserved,
    (SELECT avg((movie_id IN (SELECT movie_id FROM recs))::INT) FROM listed) AS catalog_coverage
FROM recs
