-- The store's entries that lookups return.
SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY entry_no)::INT AS rec_rank
FROM $recoverable_entries WHERE NOT contains(stored_title, ':')
