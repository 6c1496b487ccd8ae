WITH days AS (
    SELECT movie_id, click_time::DATE AS click_day,
        count(*) FILTER (logged) AS log_clicks, count(*) FILTER (NOT logged) AS topic_clicks
    FROM (
        SELECT movie_id, click_time, true AS logged FROM $logged_clicks
        UNION ALL
        SELECT movie_id, click_time, false FROM $clicks
    )
    GROUP BY ALL
)
SELECT *,
    sum(log_clicks + topic_clicks) OVER (PARTITION BY movie_id ORDER BY click_day)::BIGINT
        AS running_clicks
FROM days
