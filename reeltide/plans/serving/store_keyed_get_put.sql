SELECT request_id, earlier.packed AS packed_before, later.packed AS packed_after
FROM rec_requests
LEFT JOIN rec_store earlier ON earlier.row_key = user_key
LEFT JOIN $published_store later ON later.row_key = user_key
