SELECT window_start, movie_id,
    arg_max(window_end, batch_id) AS window_end, arg_max(click_count, batch_id) AS click_count,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS stored_rows
FROM $history GROUP BY ALL
