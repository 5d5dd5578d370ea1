-- The ten reviews with the highest BM25 score for two words.
WITH reviews AS (
    SELECT regexp_replace(username, '\r?\n\z', '') AS username,
           CASE WHEN regexp_matches(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(rating, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS INTEGER) END AS rating,
           regexp_replace(title, '\r?\n\z', '') AS title,
           review,
           replace(replace(regexp_replace(file_name, '\.csv\z', ''), ':', '-'), '#', '-') AS movie
    FROM movie_reviews
), worded AS (
    SELECT movie, username, review, [lower(w) FOR w IN regexp_extract_all(review, '(\p{L}+)', 1)] AS words FROM reviews
), lengths AS (
    SELECT row_number() OVER () AS id, *, len(words) AS l FROM worded WHERE len(words) > 0
), totals AS (
    SELECT count(*) AS n, avg(l) AS a FROM lengths
), hits AS (
    SELECT id, q.word, l, len(list_filter(words, lambda w: w = q.word)) AS f
    FROM lengths, (VALUES ('gripping'), ('soundtrack')) AS q(word) WHERE list_contains(words, q.word)
), holding AS (
    SELECT word, count(*) AS h FROM hits GROUP BY word
), scored AS (
    SELECT id, round(sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
    FROM hits JOIN holding USING (word), totals GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, movie NULLS FIRST, username NULLS FIRST, review NULLS FIRST) AS INTEGER) AS rank,
       movie, username, review, score
FROM scored JOIN lengths USING (id)
QUALIFY rank <= 10
