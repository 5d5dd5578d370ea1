-- Log movie ids absent from the metadata table.
SELECT movie_id, count(*) AS rows, count(DISTINCT user_id) AS users FROM rating_log
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM movie_meta)
GROUP BY movie_id
