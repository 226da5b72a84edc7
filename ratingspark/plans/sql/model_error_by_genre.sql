-- The saved dot model's error and coverage under each genre name.
WITH names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
), errors AS (
    SELECT movie_id, round_even(list_dot_product(u.dot_vec, m.dot_vec), 0) - rating AS error
    FROM ratings
    LEFT JOIN user_vectors AS u USING (user_id)
    LEFT JOIN movie_vectors AS m USING (movie_id)
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
)
SELECT genre,
       count(error) AS n_scored,
       count(*) - count(error) AS n_skipped,
       avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors JOIN names USING (movie_id)
GROUP BY genre
