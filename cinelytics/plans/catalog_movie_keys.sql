-- Review join key of every raw catalog row.
SELECT name, year, replace(replace(name, ':', '-'), '#', '-') || ' ' || CAST(year AS VARCHAR) AS movie_key
FROM movie_catalog
