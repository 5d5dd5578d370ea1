-- Thirty-minute runtime bands.
WITH catalog AS (
    SELECT * FROM movie_catalog
    QUALIFY row_number() OVER (
        PARTITION BY name, year
        ORDER BY num_raters DESC NULLS LAST, rating DESC NULLS LAST,
                 run_length DESC NULLS LAST, genres DESC NULLS LAST) = 1
), m AS (SELECT rating, 60 * coalesce(TRY_CAST(regexp_extract(run_length, '([0-9]+)h', 1) AS INTEGER), 0)
         + coalesce(TRY_CAST(regexp_extract(run_length, '([0-9]+)min', 1) AS INTEGER), 0) AS minutes FROM catalog WHERE run_length IS NOT NULL)
SELECT CAST(minutes // 30 * 30 AS INTEGER) AS band_start, count(*) AS movies, avg(rating) AS avg_rating,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM m GROUP BY 1
