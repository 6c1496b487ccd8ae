-- Every request with the key it looks up, null if it is invalid.
SELECT *,
    CASE WHEN regexp_full_match(user_key, ' *\d*[1-9]\d* *') THEN trim(user_key) END AS row_key
FROM rec_requests
