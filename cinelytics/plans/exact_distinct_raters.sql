-- Exact ratings and distinct users per movie (the estimate is checked against it).
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS distinct_users
FROM rating_log WHERE movie_id IS NOT NULL GROUP BY movie_id
