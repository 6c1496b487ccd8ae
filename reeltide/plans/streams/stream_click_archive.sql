SELECT DISTINCT partition_id, msg_offset, movie_id, click_time, click_time::DATE AS click_day
FROM $clicks
