WITH served AS (
    SELECT movie_id, sum(click_count)::BIGINT AS served_total FROM ranking_history GROUP BY ALL
),
latest AS (
    SELECT DISTINCT * FROM ranking_history
    WHERE batch_id = (SELECT max(batch_id) FROM ranking_history)
),
totals AS (
    SELECT movie_id,
        sum(if(epoch_us(window_start) % 10000000 = 0, click_count, 0))::BIGINT AS true_clicks,
        coalesce(sum(click_count), 0)::BIGINT AS snapshot_total,
        served_total
    FROM served LEFT JOIN latest USING (movie_id) GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY true_clicks DESC, movie_id) AS true_place,
    row_number() OVER (ORDER BY served_total DESC, movie_id) AS served_place,
    served_total / nullif(true_clicks, 0) AS inflation
FROM totals
