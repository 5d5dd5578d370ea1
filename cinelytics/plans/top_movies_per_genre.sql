-- Ten best-rated movies per genre token.
WITH catalog AS (
    SELECT * FROM movie_catalog
    QUALIFY row_number() OVER (
        PARTITION BY name, year
        ORDER BY num_raters DESC NULLS LAST, rating DESC NULLS LAST,
                 run_length DESC NULLS LAST, genres DESC NULLS LAST) = 1
), tokens AS (
    SELECT c.*, t.genre
    FROM catalog c, unnest(string_split(regexp_replace(c.genres, '[\s\x0B]', '', 'g'), ';')) AS t(genre)
    WHERE t.genre <> ''
), d AS (SELECT DISTINCT name, year, rating, num_raters, genre FROM tokens WHERE rating IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, num_raters DESC NULLS LAST,
                                   name ASC NULLS FIRST, year ASC NULLS FIRST) AS rank FROM d)
SELECT genre, CAST(rank AS INTEGER) AS rank, name, year, rating, num_raters FROM r WHERE rank <= 10
