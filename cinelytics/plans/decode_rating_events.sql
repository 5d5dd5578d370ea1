-- Typed payload of every rating message.
WITH ev AS (
    SELECT partition, "offset", "timestamp", epoch_ms("timestamp") AS ms, key, value,
           CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM rating_events
),
decoded AS (
    SELECT partition, "offset", "timestamp", ms, key, value,
           TRY_CAST(trunc(TRY_CAST(j->>'$.id' AS DECIMAL(38,6))) AS BIGINT) AS id,
           j->>'$.imdb_id' AS imdb_id,
           TRY_CAST(trunc(TRY_CAST(j->>'$.budget' AS DECIMAL(38,6))) AS BIGINT) AS budget,
           j->>'$.genres' AS genres,
           j->>'$.original_language' AS original_language,
           j->>'$.original_title' AS original_title,
           CASE WHEN isfinite(TRY_CAST(j->>'$.popularity' AS DOUBLE)) THEN TRY_CAST(j->>'$.popularity' AS DOUBLE) END AS popularity,
           j->>'$.poster_path' AS poster_path,
           j->>'$.production_companies' AS production_companies,
           j->>'$.release_date' AS release_date,
           CASE WHEN isfinite(TRY_CAST(j->>'$.revenue' AS DOUBLE)) THEN TRY_CAST(j->>'$.revenue' AS DOUBLE) END AS revenue,
           CASE WHEN isfinite(TRY_CAST(j->>'$.runtime' AS DOUBLE)) THEN TRY_CAST(j->>'$.runtime' AS DOUBLE) END AS runtime,
           CASE WHEN isfinite(TRY_CAST(j->>'$.vote_average' AS DOUBLE)) THEN TRY_CAST(j->>'$.vote_average' AS DOUBLE) END AS vote_average,
           TRY_CAST(trunc(TRY_CAST(j->>'$.vote_count' AS DECIMAL(38,6))) AS BIGINT) AS vote_count,
           j->>'$.user_id' AS user_id,
           CASE WHEN isfinite(TRY_CAST(j->>'$.rating' AS DOUBLE)) THEN TRY_CAST(j->>'$.rating' AS DOUBLE) END AS rating
    FROM ev
),
horizon AS (SELECT max(epoch_ms("timestamp")) - 1000 AS cut FROM rating_events)
SELECT partition, "offset", "timestamp", id, imdb_id, budget, genres, original_language, original_title, popularity,
       poster_path, production_companies, release_date, revenue, runtime, vote_average, vote_count, user_id, rating FROM decoded
