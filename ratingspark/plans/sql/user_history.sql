-- What each requested user has rated.
SELECT user_id, movie_id, rating, title, genres, count(*) OVER (PARTITION BY user_id) AS n_rated
FROM ratings JOIN movies USING (movie_id)
WHERE user_id IN (SELECT user_id FROM requests)
