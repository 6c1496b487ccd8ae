WITH raters AS (
    SELECT user_id, user_id::VARCHAR AS row_key,
        max(rated_at) FILTER (rated_at BETWEEN 1 AND 4102444799) AS last_rated_at
    FROM $valid_ratings GROUP BY user_id
)
SELECT row_key, last_rated_at,
    if(user_id IS NULL OR last_rated_at < 1725408000, 'expired', 'kept') AS outcome,
    if(outcome = 'kept', rec_store.packed, NULL) AS packed
FROM rec_store LEFT JOIN raters USING (row_key)
