-- What was known of the film and the user before each rating.
WITH rows AS (
    SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT *, count(*) OVER film, avg(rating) OVER film, count(*) OVER own, avg(rating) OVER own FROM rows
WINDOW film AS (PARTITION BY movieId ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       own AS (PARTITION BY userId ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
