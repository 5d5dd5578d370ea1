-- Review texts posted by several (movie, username) pairs.
WITH reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
), t AS (SELECT lower(regexp_replace(review, '^[\s\x0B]+|[\s\x0B]+$', '', 'g')) AS text, movie, username
                 FROM reviews)
SELECT text, count(*) AS rows, count(DISTINCT row(movie, username)) AS pairs, count(DISTINCT movie) AS movies,
       count(DISTINCT username) AS users
FROM t WHERE text IS NOT NULL AND length(text) >= 20 GROUP BY text HAVING count(DISTINCT row(movie, username)) >= 2
