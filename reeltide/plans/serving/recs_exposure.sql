WITH counts AS (
    SELECT movie_id, count(rec_rank) AS rec_count, count(*) FILTER (rec_rank = 1) AS first_count,
        count(DISTINCT user_id) FILTER (rec_rank IS NULL) AS rater_count
    FROM (SELECT * FROM $top_three UNION ALL BY NAME SELECT * FROM $valid_ratings)
    GROUP BY ALL
)
SELECT *,
    rec_count / nullif(sum(rec_count) OVER (), 0) AS rec_share,
    rater_count / nullif(sum(rater_count) OVER (), 0) AS rater_share,
    rec_share / nullif(rater_share, 0) AS amplification
FROM counts
