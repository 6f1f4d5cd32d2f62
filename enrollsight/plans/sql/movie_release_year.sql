-- Clean title and trailing '(dddd)' release year of every film.
WITH t AS (SELECT movieId, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title FROM movies)
SELECT movieId,
       CASE WHEN regexp_matches(title, '^(.*?)\s*\(([0-9]{4})\)$')
            THEN regexp_replace(regexp_extract(title, '^(.*?)\s*\(([0-9]{4})\)$', 1), '\s+$', '')
            ELSE title END AS clean_title,
       CASE WHEN regexp_matches(title, '^(.*?)\s*\(([0-9]{4})\)$')
            THEN CAST(regexp_extract(title, '^(.*?)\s*\(([0-9]{4})\)$', 2) AS INTEGER) END AS release_year
FROM t
