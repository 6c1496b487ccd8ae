WITH fresh AS $top_three,
stored AS (
    SELECT user_id, movie_id, min(rec_rank) AS rec_rank
    FROM $readable_entries JOIN (SELECT DISTINCT user_id FROM fresh) ON row_key = user_id::VARCHAR
    GROUP BY ALL
)
SELECT user_id,
    count(fresh.rec_rank + stored.rec_rank)::INT AS kept_count,
    (count(*) - count(stored.rec_rank))::INT AS added_count,
    (count(*) - count(fresh.rec_rank))::INT AS dropped_count,
    count(*) FILTER (fresh.rec_rank = 1 AND stored.rec_rank = 1) = 0 AS top_changed
FROM fresh FULL JOIN stored USING (user_id, movie_id) GROUP BY ALL
