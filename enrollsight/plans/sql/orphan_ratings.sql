-- Films named by ratings but missing from the catalogue.
WITH d AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL)
SELECT movieId, count(*) AS rows, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM d WHERE movieId NOT IN (SELECT movieId FROM movies)
GROUP BY movieId
