-- Movies listing two different genre tokens together.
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
), d AS (SELECT DISTINCT name, year, genre FROM tokens)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM d a JOIN d b ON a.name IS NOT DISTINCT FROM b.name AND a.year IS NOT DISTINCT FROM b.year AND a.genre < b.genre
GROUP BY 1, 2
