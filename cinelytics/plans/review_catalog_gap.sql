-- The hundred movies whose review mean departs most from the catalog rating.
WITH catalog AS (
    SELECT * FROM movie_catalog
    QUALIFY row_number() OVER (
        PARTITION BY name, year
        ORDER BY num_raters DESC NULLS LAST, rating DESC NULLS LAST,
                 run_length DESC NULLS LAST, genres DESC NULLS LAST) = 1
), reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
), keyed AS (
    SELECT c.*, replace(replace(name, ':', '-'), '#', '-') || ' ' || CAST(year AS VARCHAR) AS movie
    FROM catalog c
),
s AS (SELECT movie, avg(rating) AS review_mean, count(*) AS reviews FROM reviews GROUP BY movie),
j AS (SELECT k.name, k.year, k.rating, s.review_mean, s.reviews, s.review_mean - k.rating AS gap
      FROM keyed k JOIN s ON k.movie = s.movie WHERE s.review_mean IS NOT NULL AND k.rating IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY abs(gap) DESC, name, year) AS INTEGER) AS rank, *
FROM j ORDER BY rank LIMIT 100
