-- The ten best movies of every genre, matching whole names.
WITH scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS weighted_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
), names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)
SELECT genre,
       CAST(row_number() OVER (
           PARTITION BY genre ORDER BY round(weighted_score, 9) DESC, movie_id
       ) AS INTEGER) AS rank,
       movie_id, title, n_ratings, mean_rating, weighted_score
FROM scores JOIN movies USING (movie_id) JOIN names USING (movie_id)
QUALIFY rank <= 10
