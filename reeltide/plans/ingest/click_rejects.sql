SELECT partition_id, msg_offset,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN NOT is_object THEN 'not_json_object'
        WHEN movie_id IS NULL THEN 'bad_movie_id'
        ELSE 'bad_timestamp'
    END AS reason,
    coalesce(octet_length(payload), 0)::INT AS payload_bytes,
    count(*) AS deliveries
FROM $decoded_messages WHERE movie_id IS NULL OR click_time IS NULL GROUP BY ALL
