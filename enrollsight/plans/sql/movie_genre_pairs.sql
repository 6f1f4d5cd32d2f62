-- One row per film and distinct cleaned genre item.
SELECT DISTINCT movieId, g AS genre
  FROM (SELECT movieId, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g FROM movies)
  WHERE g <> ''
