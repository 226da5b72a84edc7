-- Each pair's highest rating and number of rows, once all ratings have arrived.
SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_rows
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id
