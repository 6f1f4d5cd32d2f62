-- Half-up mean rating per genre item, each rating counted once per distinct genre of its film.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
pairs AS (
  SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g FROM movies)
  WHERE g <> ''
),
g AS (SELECT p.genre, count(*) AS n, sum(CAST(c.rating * 2 AS BIGINT)) AS h FROM c JOIN pairs p ON p.movieId = c.movieId GROUP BY p.genre)
SELECT genre AS genres, CAST(floor((100 * h + n) / (2 * n)) / 100 AS DECIMAL(10,2)) AS avgRating FROM g
