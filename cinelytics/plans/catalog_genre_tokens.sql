-- Genre tokens of every raw catalog row.
WITH catalog AS (SELECT * FROM movie_catalog), tokens AS (
    SELECT c.*, t.genre
    FROM catalog c, unnest(string_split(regexp_replace(c.genres, '[\s\x0B]', '', 'g'), ';')) AS t(genre)
    WHERE t.genre <> ''
)
SELECT name, year, genre FROM tokens
