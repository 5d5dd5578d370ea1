-- Rated reviews and mean score per reviewer and catalog genre.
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
j AS (SELECT r.username, r.rating, k.genres FROM reviews r JOIN keyed k ON r.movie = k.movie
      WHERE r.rating IS NOT NULL AND r.username IS NOT NULL)
SELECT username, t.genre, count(*) AS rated, avg(rating) AS avg_rating
FROM j, unnest(string_split(regexp_replace(j.genres, '[\s\x0B]', '', 'g'), ';')) AS t(genre)
WHERE t.genre <> '' GROUP BY username, t.genre
