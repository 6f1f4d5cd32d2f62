-- Ten catalogue films with the highest half-up mean rating, ties to the smaller movieId.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
f AS (SELECT movieId, count(*) AS n, sum(CAST(rating * 2 AS BIGINT)) AS h FROM c GROUP BY movieId),
r AS (
  SELECT f.movieId, substr(regexp_replace(m.title, '^\s+|\s+$', '', 'g'), 1, 100) AS title,
         CAST(floor((100 * h + n) / (2 * n)) / 100 AS DECIMAL(10,2)) AS avgRating
  FROM f JOIN movies m ON m.movieId = f.movieId
)
SELECT movieId, title, avgRating FROM r ORDER BY avgRating DESC, movieId LIMIT 10
