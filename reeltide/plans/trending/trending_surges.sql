WITH hours AS (
    SELECT movie_id, date_trunc('hour', click_time) AS hour_start, count(*) AS click_count
    FROM $clicks GROUP BY ALL
),
compared AS (
    SELECT h.*, coalesce(sum(p.click_count), 0)::BIGINT AS prior_clicks
    FROM hours h
    LEFT JOIN hours p ON p.movie_id = h.movie_id
        AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, 24 * click_count / nullif(prior_clicks, 0) AS lift
FROM compared WHERE click_count >= 10 AND 24 * click_count >= 5 * prior_clicks
