-- Newest valid rating per user and film (highest rating on a time tie), with its distinct versions.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT userId, movieId,
       arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at, count(*) AS versions
FROM c GROUP BY userId, movieId
