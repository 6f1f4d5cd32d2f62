-- Ratings, raters and mean rating per UTC calendar month.
WITH c AS (SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating
FROM c GROUP BY 1
