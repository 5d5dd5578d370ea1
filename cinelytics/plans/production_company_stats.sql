-- Movies, revenue and release years per production company.
WITH meta AS (
    SELECT * FROM movie_meta
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY vote_count DESC NULLS LAST, CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST,
                 imdb_id DESC NULLS LAST, budget DESC NULLS LAST, genres DESC NULLS LAST,
                 original_language DESC NULLS LAST, original_title DESC NULLS LAST, poster_path DESC NULLS LAST,
                 production_companies DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST,
                 runtime DESC NULLS LAST, vote_average DESC NULLS LAST) = 1
), g AS (SELECT unnest(-- names of a Python-literal object list, single- or double-quoted
    list_distinct(list_concat(regexp_extract_all(production_companies, '''name'': ''([^'']*)''', 1),
                              regexp_extract_all(production_companies, '''name'': "([^"]*)"', 1)))) AS company, revenue,
                         CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]{4}$')
                              THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS y FROM meta)
SELECT company, count(*) AS movies,
       coalesce(sum(CASE WHEN revenue > 0 AND isfinite(revenue) THEN revenue END), 0) AS total_revenue,
       min(y) AS first_year, max(y) AS last_year
FROM g GROUP BY company
