WITH days AS (
    SELECT DISTINCT make_timestamp(epoch_us(arrived_at))::DATE AS batch_day FROM click_messages
),
snapshots AS (
    SELECT batch_day, movie_id,
        count(DISTINCT window_start) AS window_rows, count(*) AS snapshot_total
    FROM days JOIN $windowed_clicks ON arrived_at::DATE <= batch_day GROUP BY ALL
)
SELECT *,
    sum(snapshot_total) OVER (PARTITION BY movie_id ORDER BY batch_day)::BIGINT AS served_total
FROM snapshots
