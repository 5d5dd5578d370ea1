-- Revenue as a percentage of budget per movie.
WITH meta AS (
    SELECT * FROM movie_meta
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY vote_count DESC NULLS LAST, CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST,
                 imdb_id DESC NULLS LAST, budget DESC NULLS LAST, genres DESC NULLS LAST,
                 original_language DESC NULLS LAST, original_title DESC NULLS LAST, poster_path DESC NULLS LAST,
                 production_companies DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST,
                 runtime DESC NULLS LAST, vote_average DESC NULLS LAST) = 1
)
SELECT id, original_title, budget, CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
       CASE WHEN budget <> 0 AND isfinite(revenue) THEN revenue / budget * 100 END AS earning_percentage
FROM meta
