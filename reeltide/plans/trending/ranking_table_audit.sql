WITH pairs AS (
    SELECT DISTINCT batch_id, window_start, movie_id, click_count FROM ranking_history
),
batches AS (
    SELECT batch_id, count(*) AS stored_rows, lag(batch_id) OVER (ORDER BY batch_id) AS before
    FROM ranking_history GROUP BY batch_id
),
earlier AS (
    SELECT batches.batch_id, window_start, movie_id, click_count AS earlier_count
    FROM batches JOIN pairs ON pairs.batch_id = batches.before
)
SELECT batch_id, stored_rows, stored_rows - count(click_count) AS repeated_rows,
    coalesce(batch_id - before - 1, 0) AS skipped_batches,
    count(*) - count(earlier_count) AS new_pairs,
    count(*) - count(click_count) AS lost_pairs,
    count(*) FILTER (click_count > earlier_count) AS raised_pairs,
    count(*) FILTER (click_count < earlier_count) AS lowered_pairs
FROM (SELECT * FROM pairs FULL JOIN earlier USING (batch_id, window_start, movie_id))
JOIN batches USING (batch_id)
GROUP BY batch_id, stored_rows, before
