-- (name, year) pairs stored more than once.
SELECT name, year, count(*) AS copies,
       count(DISTINCT row(name, year, run_length, genres, rating, num_raters)) AS variants,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_catalog GROUP BY name, year HAVING count(*) > 1
