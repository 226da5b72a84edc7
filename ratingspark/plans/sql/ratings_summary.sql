-- The size of the log, and its mean and highest rating.
SELECT count(*) AS n_rows,
       count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating,
       max(rating) AS max_rating
FROM ratings
