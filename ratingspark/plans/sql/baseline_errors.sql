-- The test error of three predictors that need only the train means.
WITH labelled AS (
    SELECT movie_id, rating, md5('42:' || user_id || ':' || movie_id) < '33333333' AS is_test
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
), trained AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS mean
    FROM labelled
    WHERE NOT is_test
    GROUP BY movie_id
), test AS (
    SELECT rating, n, mean, (SELECT avg(rating) FROM labelled WHERE NOT is_test) AS overall
    FROM labelled LEFT JOIN trained USING (movie_id)
    WHERE is_test
), errors AS (
    SELECT 'global_mean' AS predictor, overall - rating AS error FROM test
    UNION ALL
    SELECT 'movie_mean', coalesce(mean, overall) - rating FROM test
    UNION ALL
    SELECT 'weighted_score', coalesce((n * mean + 30 * overall) / (n + 30), overall) - rating
    FROM test
)
SELECT predictor, count(error) AS n_scored, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (VALUES ('global_mean'), ('movie_mean'), ('weighted_score')) AS predictors (predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
