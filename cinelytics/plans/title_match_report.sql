-- Catalog rows whose name equals each metadata title, and their years.
WITH catalog AS (
    SELECT * FROM movie_catalog
    QUALIFY row_number() OVER (
        PARTITION BY name, year
        ORDER BY num_raters DESC NULLS LAST, rating DESC NULLS LAST,
                 run_length DESC NULLS LAST, genres DESC NULLS LAST) = 1
), meta AS (
    SELECT * FROM movie_meta
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY vote_count DESC NULLS LAST, CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST,
                 imdb_id DESC NULLS LAST, budget DESC NULLS LAST, genres DESC NULLS LAST,
                 original_language DESC NULLS LAST, original_title DESC NULLS LAST, poster_path DESC NULLS LAST,
                 production_companies DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST,
                 runtime DESC NULLS LAST, vote_average DESC NULLS LAST) = 1
),
n AS (SELECT name, count(*) AS c, list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))) AS y
      FROM catalog WHERE name IS NOT NULL GROUP BY name)
SELECT m.id, m.original_title, coalesce(n.c, 0) AS catalog_matches, coalesce(n.y, []::INTEGER[]) AS years
FROM meta m LEFT JOIN n ON m.original_title = n.name
