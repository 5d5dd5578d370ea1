-- Movies, budgets and revenue per metadata genre name.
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
    list_distinct(list_concat(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1),
                              regexp_extract_all(genres, '''name'': "([^"]*)"', 1)))) AS genre, budget, revenue FROM meta)
SELECT genre, count(*) AS movies, count(CASE WHEN budget > 0 THEN 1 END) AS budgeted,
       coalesce(sum(CASE WHEN budget > 0 THEN budget END), 0) AS total_budget,
       coalesce(sum(CASE WHEN revenue > 0 AND isfinite(revenue) THEN revenue END), 0) AS total_revenue
FROM g GROUP BY genre
