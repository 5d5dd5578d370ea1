-- Complete ratings-log rows with a typed time.
SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) AS rated_time
FROM rating_log WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
