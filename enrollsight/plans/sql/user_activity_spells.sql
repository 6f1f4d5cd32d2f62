-- Stretches of each user's ratings without a pause of over 30 days.
WITH rows AS (
    SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
marked AS (
    SELECT *, CASE WHEN rated_at - lag(rated_at) OVER w <= INTERVAL 30 DAY THEN 0 ELSE 1 END AS is_new FROM rows WINDOW w AS (PARTITION BY userId ORDER BY rated_at)),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY userId ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS spell FROM marked)
SELECT userId, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies
FROM numbered GROUP BY userId, spell
