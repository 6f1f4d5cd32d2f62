-- Count and half-up mean per genre and UTC year, with genre subtotals and a grand total.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
pairs AS (SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g FROM movies)
  WHERE g <> ''),
r AS (
  SELECT p.genre, CAST(year(timezone('UTC', c.rated_at)) AS INTEGER) AS year, CAST(c.rating * 2 AS BIGINT) AS h
  FROM c JOIN pairs p ON p.movieId = c.movieId
),
g AS (SELECT genre, year, count(*) AS n_ratings, sum(h) AS sum_halves FROM r GROUP BY ROLLUP (genre, year))
SELECT genre, year, n_ratings, CAST(floor((100 * sum_halves + n_ratings) / (2 * n_ratings)) / 100 AS DECIMAL(10,2)) AS avg_rating FROM g
