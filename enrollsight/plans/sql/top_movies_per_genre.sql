-- Ten most rated catalogue films per genre.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
films AS (SELECT movieId, count(*) AS n_ratings, sum(CAST(rating * 2 AS BIGINT)) AS sum_halves FROM c GROUP BY movieId),
pairs AS (SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g FROM movies)
  WHERE g <> ''),
ranked AS (
  SELECT p.genre, f.movieId, f.n_ratings, f.sum_halves,
         row_number() OVER (PARTITION BY p.genre ORDER BY f.n_ratings DESC, f.movieId ASC) AS rank
  FROM films f JOIN pairs p ON p.movieId = f.movieId
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, n_ratings, CAST(floor((100 * sum_halves + n_ratings) / (2 * n_ratings)) / 100 AS DECIMAL(10,2)) AS avg_rating
FROM ranked WHERE rank <= 10
