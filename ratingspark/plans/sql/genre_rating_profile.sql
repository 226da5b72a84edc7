-- Each genre's movies, ratings, users and mean rating.
WITH names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)
SELECT genre,
       count(DISTINCT movie_id) AS n_movies,
       count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM names LEFT JOIN (SELECT * FROM ratings WHERE rating IS NOT NULL) USING (movie_id)
GROUP BY genre
