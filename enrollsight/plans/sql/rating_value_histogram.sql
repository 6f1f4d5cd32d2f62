-- Rows and share of each star value among counted ratings.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
stars(rating) AS (VALUES (0.5), (1.0), (1.5), (2.0), (2.5), (3.0), (3.5), (4.0), (4.5), (5.0)),
h AS (SELECT s.rating, count(c.rating) AS rows FROM stars s LEFT JOIN c ON c.rating = s.rating GROUP BY s.rating)
SELECT CAST(rating AS DOUBLE) AS rating, rows,
       CASE WHEN sum(rows) OVER () > 0 THEN CAST(rows AS DOUBLE) / sum(rows) OVER () END AS share
FROM h
