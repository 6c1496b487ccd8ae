SELECT partition_id, msg_offset, movie_id, click_time FROM $clicks
