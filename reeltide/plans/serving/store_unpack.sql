SELECT row_key, entry_no, rec_rank, movie_id, nullif(stored_title, '') AS title, score
FROM $readable_entries
