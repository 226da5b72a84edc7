-- Every rating of a catalogued movie, with its title and genres.
SELECT user_id, movie_id, rating, title, genres
FROM ratings JOIN movies USING (movie_id)
