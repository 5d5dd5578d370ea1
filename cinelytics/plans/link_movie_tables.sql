-- The catalog row that fits every metadata movie by title and release year.
WITH meta AS (
    SELECT * FROM movie_meta
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY vote_count DESC NULLS LAST, CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST,
                 imdb_id DESC NULLS LAST, budget DESC NULLS LAST, genres DESC NULLS LAST,
                 original_language DESC NULLS LAST, original_title DESC NULLS LAST, poster_path DESC NULLS LAST,
                 production_companies DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST,
                 runtime DESC NULLS LAST, vote_average DESC NULLS LAST) = 1
), catalog AS (
    SELECT * FROM movie_catalog
    QUALIFY row_number() OVER (
        PARTITION BY name, year
        ORDER BY num_raters DESC NULLS LAST, rating DESC NULLS LAST,
                 run_length DESC NULLS LAST, genres DESC NULLS LAST) = 1
), m AS (
    SELECT *, trim(regexp_replace(lower(original_title), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS form,
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(release_date[1:4] AS INTEGER) END AS release_year
    FROM meta
), linked AS (
    SELECT m.id, m.original_title, m.release_year, c.name, c.year, c.rating AS catalog_rating, m.budget, m.revenue
    FROM m LEFT JOIN catalog c ON m.form = trim(regexp_replace(lower(c.name), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AND abs(c.year - m.release_year) <= 1
    QUALIFY row_number() OVER (
        PARTITION BY m.id
        ORDER BY abs(c.year - m.release_year), c.num_raters DESC NULLS LAST, c.name, c.year) = 1
)
SELECT id, original_title, release_year, name, year FROM linked
