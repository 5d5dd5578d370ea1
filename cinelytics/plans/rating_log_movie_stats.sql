-- Ratings, distinct users and mean rating per logged movie, with its title.
WITH meta AS (
    SELECT * FROM movie_meta
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY vote_count DESC NULLS LAST, CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST,
                 imdb_id DESC NULLS LAST, budget DESC NULLS LAST, genres DESC NULLS LAST,
                 original_language DESC NULLS LAST, original_title DESC NULLS LAST, poster_path DESC NULLS LAST,
                 production_companies DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST,
                 runtime DESC NULLS LAST, vote_average DESC NULLS LAST) = 1
), s AS (SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
                  FROM rating_log WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT s.movie_id, m.original_title, s.ratings, s.users, s.avg_rating FROM s LEFT JOIN meta m ON s.movie_id = m.id
