-- The messages that are clicks.
SELECT * FROM $decoded_messages WHERE movie_id IS NOT NULL AND click_time IS NOT NULL
