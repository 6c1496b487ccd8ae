SELECT row_key, entry_no, movie_id, score, stored_title, title,
    contains(stored_title, ':') AS recovered, coalesce(title <> stored_title, false) AS retitled
FROM $recoverable_entries LEFT JOIN $catalog USING (movie_id)
