-- The hundred most prolific reviewers.
WITH reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
), s AS (SELECT username, count(*) AS reviews, count(DISTINCT movie) AS movies, avg(rating) AS avg_rating
                 FROM reviews GROUP BY username)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, username ASC NULLS LAST) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 100
