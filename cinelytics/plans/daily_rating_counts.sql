-- Ratings per UTC calendar day.
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day, count(*) AS ratings,
       count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
FROM rating_log WHERE rated_at IS NOT NULL GROUP BY 1
