-- Invalid ratings rows, repeats included, with the first rule broken.
SELECT userId, movieId, rating, rated_at, reason
FROM (SELECT *, CASE WHEN userId IS NULL THEN 'null_user'
              WHEN movieId IS NULL THEN 'null_movie'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) OR isnan(rating) THEN 'bad_rating'
              WHEN rated_at IS NULL THEN 'null_time'
         END AS reason FROM ratings)
WHERE reason IS NOT NULL
