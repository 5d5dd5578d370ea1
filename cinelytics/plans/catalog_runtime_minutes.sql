-- Runtime minutes of every raw catalog row.
SELECT name, year, run_length, CAST(CASE WHEN run_length IS NOT NULL THEN 60 * coalesce(TRY_CAST(regexp_extract(run_length, '([0-9]+)h', 1) AS INTEGER), 0)
         + coalesce(TRY_CAST(regexp_extract(run_length, '([0-9]+)min', 1) AS INTEGER), 0) END AS INTEGER) AS minutes
FROM movie_catalog
