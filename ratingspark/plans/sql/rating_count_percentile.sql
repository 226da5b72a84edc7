-- The interpolated 70th percentile of ratings per movie.
WITH counts AS (
    SELECT count(rating) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT count(*) AS n_movies,
       quantile_cont(n, 0.7) AS p70,
       count(*) FILTER (n > 30) AS n_over_30
FROM counts
