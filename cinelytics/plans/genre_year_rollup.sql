-- Genre and year counts with genre subtotals and a grand total.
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
)
SELECT CASE grouping(genre, year) WHEN 0 THEN 'genre_year' WHEN 1 THEN 'genre' ELSE 'all' END AS level,
       genre, year, count(*) AS movies, avg(rating) AS avg_rating
FROM tokens WHERE year IS NOT NULL GROUP BY ROLLUP (genre, year)
