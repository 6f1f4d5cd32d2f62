-- Per genre: distinct raters, distinct rated films, valid ratings and ratings / (raters * films).
WITH c AS (
  SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
pairs AS (
  SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g FROM movies)
  WHERE g <> ''
),
g AS (
  SELECT p.genre, count(DISTINCT c.userId) AS n_users, count(DISTINCT c.movieId) AS n_movies, count(*) AS n_ratings
  FROM c JOIN pairs p ON p.movieId = c.movieId GROUP BY p.genre
)
SELECT genre, n_users, n_movies, n_ratings, CAST(n_ratings AS DOUBLE) / (n_users * n_movies) AS density FROM g
