-- Ratings per title and minute over all messages but resent copies, with the number of late ones.
WITH m AS (
    SELECT *, coalesce(epoch_ms(max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                       - epoch_ms("timestamp") > 1000, false) AS is_late
    FROM rating_events
), firsts AS (
    SELECT "timestamp", is_late, CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM m QUALIFY row_number() OVER (PARTITION BY key, value, "timestamp" ORDER BY partition, "offset") = 1
), typed AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, j->>'$.original_title' AS original_title, is_late,
           CASE WHEN isfinite(TRY_CAST(j->>'$.rating' AS DOUBLE)) THEN TRY_CAST(j->>'$.rating' AS DOUBLE) END AS rating
    FROM firsts
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, original_title,
       count(rating) AS count, avg(rating) AS avg_rating, count(*) FILTER (WHERE is_late) AS late
FROM typed GROUP BY window_start, original_title
