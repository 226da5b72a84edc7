-- Every usable rating with its movie's title and genres, once all have arrived.
SELECT user_id, movie_id, rating, rated_at, title, genres
FROM ratings JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL AND rating IS NOT NULL
