-- Each movie's ten most similar movies by votes, by brute force.
WITH votes AS (
    SELECT *, sqrt(sum(vote * vote) OVER (PARTITION BY movie_id)) AS length FROM $votes
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
        sum(a.vote * b.vote) / any_value(a.length * b.length) AS similarity,
        count(*) AS common_raters
    FROM votes a JOIN votes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT
        AS place,
    similar_id, similarity, common_raters
FROM pairs QUALIFY place <= 10
