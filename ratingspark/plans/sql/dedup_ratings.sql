-- Each user's highest rating of each movie.
SELECT user_id, movie_id, max(rating) AS rating
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id
