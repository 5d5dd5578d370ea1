-- Movie key and row count of each review file name.
SELECT file_name, replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie,
       count(*) AS rows
FROM movie_reviews GROUP BY file_name
