-- The saved dot model's error and coverage on each day of the new ratings.
WITH errors AS (
    SELECT CAST(rated_at AS DATE) AS rated_on,
           round_even(list_dot_product(u.dot_vec, m.dot_vec), 0) - rating AS error
    FROM new_ratings
    LEFT JOIN user_vectors AS u USING (user_id)
    LEFT JOIN movie_vectors AS m USING (movie_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND rating IS NOT NULL AND rated_at IS NOT NULL
)
SELECT rated_on,
       count(error) AS n_scored,
       count(*) - count(error) AS n_skipped,
       avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY rated_on
