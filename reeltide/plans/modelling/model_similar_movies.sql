WITH directed AS (SELECT * FROM $usable_movies WHERE len([x FOR x IN v IF x <> 0]) > 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT
        AS place,
    similar_id, similarity
FROM pairs QUALIFY place <= 10
