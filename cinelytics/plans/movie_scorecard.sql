-- Ratings of every source and earnings, per metadata movie.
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
), reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
), r AS (
    SELECT movie, count(rating) AS n, avg(rating) AS mean FROM reviews GROUP BY movie
), l AS (
    SELECT movie_id, count(rating) AS n, avg(rating) AS mean FROM rating_log GROUP BY movie_id
), messages AS (
    SELECT CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM rating_events
), typed AS (
    SELECT TRY_CAST(trunc(TRY_CAST(j->>'$.id' AS DECIMAL(38,6))) AS BIGINT) AS id,
           CASE WHEN isfinite(TRY_CAST(j->>'$.rating' AS DOUBLE)) THEN TRY_CAST(j->>'$.rating' AS DOUBLE) END AS rating
    FROM messages
), e AS (
    SELECT id, count(rating) AS n, avg(rating) AS mean FROM typed GROUP BY id
)
SELECT k.id, k.name, k.year, k.catalog_rating,
       coalesce(r.n, 0) AS reviews, r.mean AS review_rating,
       coalesce(l.n, 0) AS logged, l.mean AS logged_rating,
       coalesce(e.n, 0) AS live, e.mean AS live_rating,
       CASE WHEN k.budget <> 0 AND isfinite(k.revenue) THEN k.revenue / k.budget * 100 END AS earning_percentage
FROM linked k
LEFT JOIN r ON r.movie = replace(replace(k.name, ':', '-'), '#', '-') || ' ' || CAST(k.year AS VARCHAR)
LEFT JOIN l ON l.movie_id = k.id
LEFT JOIN e ON e.id = k.id
