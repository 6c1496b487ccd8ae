SELECT * FROM $published_store
