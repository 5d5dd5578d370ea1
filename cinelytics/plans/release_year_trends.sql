-- Movies, mean positive runtime and budget per release year.
WITH meta AS (
    SELECT * FROM movie_meta
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY vote_count DESC NULLS LAST, CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST,
                 imdb_id DESC NULLS LAST, budget DESC NULLS LAST, genres DESC NULLS LAST,
                 original_language DESC NULLS LAST, original_title DESC NULLS LAST, poster_path DESC NULLS LAST,
                 production_companies DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST,
                 runtime DESC NULLS LAST, vote_average DESC NULLS LAST) = 1
), y AS (SELECT CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                             THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year, runtime, budget FROM meta)
SELECT year, count(*) AS movies, avg(CASE WHEN runtime > 0 AND isfinite(runtime) THEN runtime END) AS avg_runtime,
       avg(CASE WHEN budget > 0 THEN budget END) AS avg_budget
FROM y WHERE year IS NOT NULL GROUP BY year
