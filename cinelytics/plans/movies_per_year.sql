-- Movies and ratings per release year.
WITH catalog AS (
    SELECT * FROM movie_catalog
    QUALIFY row_number() OVER (
        PARTITION BY name, year
        ORDER BY num_raters DESC NULLS LAST, rating DESC NULLS LAST,
                 run_length DESC NULLS LAST, genres DESC NULLS LAST) = 1
)
SELECT year, count(*) AS movies, count(rating) AS rated, avg(rating) AS avg_rating, sum(num_raters) AS total_raters
FROM catalog GROUP BY year
