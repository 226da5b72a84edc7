-- For each request of a known genre, the best movies whose genres text contains it.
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
), ranked AS (
    SELECT genre, movie_id, title, n_ratings, mean_rating, weighted_score,
           row_number() OVER (
               PARTITION BY genre ORDER BY round(weighted_score, 9) DESC, movie_id
           ) AS place
    FROM scores
    JOIN movies USING (movie_id)
    JOIN (SELECT DISTINCT genre FROM names) ON contains(genres, genre)
)
SELECT request_id, CAST(place AS INTEGER) AS rank,
       genre, movie_id, title, n_ratings, mean_rating, weighted_score
FROM (SELECT DISTINCT request_id, genre, top_n FROM requests) JOIN ranked USING (genre)
WHERE place <= top_n
