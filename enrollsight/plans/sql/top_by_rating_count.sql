-- Ten catalogue films with the most counted ratings, ties to the smaller movieId.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
f AS (SELECT movieId, count(*) AS n FROM c GROUP BY movieId)
SELECT f.movieId, substr(regexp_replace(m.title, '^\s+|\s+$', '', 'g'), 1, 100) AS title, CAST(n AS INTEGER) AS ratingCnt
FROM f JOIN movies m ON m.movieId = f.movieId
ORDER BY n DESC, f.movieId LIMIT 10
