SELECT DISTINCT user_id FROM $valid_ratings
