-- The saved dot model's prediction for every pair in the log.
WITH pairs AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT user_id, movie_id,
       list_dot_product(u.dot_vec, m.dot_vec) AS prediction,
       CAST(round_even(prediction, 0) AS BIGINT) AS rounded_prediction
FROM pairs
LEFT JOIN user_vectors AS u USING (user_id)
LEFT JOIN movie_vectors AS m USING (movie_id)
