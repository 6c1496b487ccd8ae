SELECT row_key, row_number() OVER (ORDER BY row_key) AS place FROM rec_store
