-- Reviews using each word and its total occurrences.
WITH reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
), numbered AS (SELECT row_number() OVER () AS rid, review FROM reviews),
w AS (SELECT rid, lower(t.word) AS word FROM numbered, unnest(regexp_extract_all(review, '(\p{L}+)', 1)) AS t(word))
SELECT word, count(DISTINCT rid) AS reviews, count(*) AS occurrences FROM w GROUP BY word
