-- The movies whose saved vector is ten finite numbers.
SELECT movie_id, features::DOUBLE[] AS v FROM movie_vectors
WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
