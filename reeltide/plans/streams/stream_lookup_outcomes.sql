SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    CASE
        WHEN r.row_key IS NULL THEN 'invalid'
        WHEN s.row_key IS NULL THEN 'unknown'
        WHEN e.row_key IS NULL THEN 'empty'
        ELSE 'served'
    END AS outcome,
    count(DISTINCT request_id) AS request_count,
    count(e.row_key) AS entry_count
FROM $keyed_requests r
LEFT JOIN rec_store s ON s.row_key = r.row_key
LEFT JOIN $readable_entries e ON e.row_key = r.row_key
GROUP BY ALL
