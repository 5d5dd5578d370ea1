-- The five titles with the highest revenue-to-budget percentage over all messages.
WITH ev AS (
    SELECT CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM rating_events
),
decoded AS (
    SELECT j->>'$.original_title' AS original_title,
           TRY_CAST(trunc(TRY_CAST(j->>'$.budget' AS DECIMAL(38,6))) AS BIGINT) AS budget,
           CASE WHEN isfinite(TRY_CAST(j->>'$.revenue' AS DOUBLE)) THEN TRY_CAST(j->>'$.revenue' AS DOUBLE) END AS revenue
    FROM ev
),
g AS (SELECT original_title, avg(budget) AS b, avg(revenue) AS r FROM decoded GROUP BY original_title),
e AS (SELECT *, CASE WHEN b <> 0 THEN r / b * 100 END AS e FROM g)
SELECT original_title AS title, TRY_CAST(trunc(b) AS BIGINT) AS budget, TRY_CAST(trunc(r) AS BIGINT) AS revenue,
       TRY_CAST(trunc(e) AS BIGINT) AS earning_percentage
FROM e ORDER BY e DESC NULLS LAST, original_title ASC NULLS FIRST LIMIT 5
