-- Each genre, with the movies that name it and those whose genres text contains it.
WITH names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
), named AS (
    SELECT genre, count(*) AS n_named FROM names GROUP BY genre
)
SELECT genre, n_named, count(*) AS n_flagged
FROM named JOIN movies ON contains(genres, genre)
GROUP BY genre, n_named
