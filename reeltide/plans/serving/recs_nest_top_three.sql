SELECT user_id, count(*)::INT AS rec_count,
    list(struct_pack(rec_rank, movie_id, title, score) ORDER BY rec_rank) AS recs
FROM $top_three LEFT JOIN $catalog USING (movie_id) GROUP BY ALL
