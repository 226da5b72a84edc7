-- For every movie and genre, whether the movie's genres text contains the genre.
WITH names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)
SELECT movie_id, genre, CAST(coalesce(contains(genres, genre), false) AS INTEGER) AS flag
FROM (SELECT *, unnest((SELECT list(DISTINCT genre) FROM names)) AS genre FROM movies)
