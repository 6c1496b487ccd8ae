-- The users whose saved vector is ten finite numbers.
SELECT user_id, features::DOUBLE[] AS u FROM user_vectors
WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
