-- Per film with counted ratings: counts, distinct users, mean, min, max and catalogue membership.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT c.movieId, count(*) AS n_ratings, count(DISTINCT c.userId) AS n_users, avg(c.rating) AS mean_rating,
       min(c.rating) AS min_rating, max(c.rating) AS max_rating,
       c.movieId IN (SELECT movieId FROM movies) AS in_catalog
FROM c GROUP BY c.movieId
