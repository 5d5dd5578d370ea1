-- Each user's youngest rating of every movie, among logged ratings and live messages.
WITH ev AS (
    SELECT "timestamp", CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM rating_events
), ratings AS (
    SELECT user_id, movie_id, rating, to_timestamp(rated_at) AS rated_time FROM rating_log WHERE NOT isnan(rating)
    UNION ALL
    SELECT CASE WHEN regexp_matches(j->>'$.user_id', '^[0-9]+\z') THEN TRY_CAST(j->>'$.user_id' AS BIGINT) END,
           TRY_CAST(trunc(TRY_CAST(j->>'$.id' AS DECIMAL(38,6))) AS BIGINT),
           CASE WHEN isfinite(TRY_CAST(j->>'$.rating' AS DOUBLE)) THEN TRY_CAST(j->>'$.rating' AS DOUBLE) END,
           "timestamp"
    FROM ev
)
SELECT user_id, movie_id, rating, rated_time FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_time DESC, rating DESC) = 1
