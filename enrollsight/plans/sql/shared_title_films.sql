-- Trimmed titles held by two or more films.
WITH t AS (SELECT regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, movieId FROM movies)
SELECT title, count(*) AS films, list_sort(list(movieId)) AS movie_ids
FROM t GROUP BY title HAVING count(*) > 1
