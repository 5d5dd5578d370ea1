-- Reviews per movie and score.
WITH reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
)
SELECT movie, rating, count(*) AS reviews FROM reviews WHERE rating IS NOT NULL GROUP BY movie, rating
