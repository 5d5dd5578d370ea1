-- Mean rating per genre and year beside the previous year on record.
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
), g AS (SELECT genre, year, avg(rating) AS avg_rating FROM tokens WHERE year IS NOT NULL GROUP BY genre, year),
l AS (SELECT *, lag(year) OVER w AS prev_year, lag(avg_rating) OVER w AS prev_avg_rating FROM g WINDOW w AS (PARTITION BY genre ORDER BY year))
SELECT genre, year, avg_rating, prev_year, prev_avg_rating, avg_rating - prev_avg_rating AS change FROM l
