WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month_start
    FROM $valid_ratings WHERE rated_at BETWEEN 1 AND 4102444799
),
visits AS (SELECT user_id, list(DISTINCT month_start) AS months FROM dated GROUP BY ALL)
SELECT month_start, count(*) AS rating_count, avg(rating) AS mean_rating,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (month_start = list_min(months)) AS new_users,
    count(DISTINCT user_id) FILTER (list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE))
        AS retained_users
FROM dated JOIN visits USING (user_id) GROUP BY month_start
