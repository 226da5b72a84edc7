-- The number and the mean of each movie's ratings.
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
