SELECT request_id, rec_rank, movie_id,
    coalesce(nullif(stored_title, ''), '电影' || movie_id) AS label,
    score,
    round(score_text::DECIMAL(38, 18), 1)::DOUBLE AS shown_score,
    greatest(floor(score + 0.5), 0)::BIGINT AS stars
FROM $keyed_requests JOIN $readable_entries USING (row_key)
