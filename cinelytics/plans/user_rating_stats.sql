-- Per user: ratings, movies, mean rating, first and last rating time.
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
       make_timestamp(min(rated_at) * 1000000) AS first_rated, make_timestamp(max(rated_at) * 1000000) AS last_rated
FROM rating_log WHERE user_id IS NOT NULL GROUP BY user_id
