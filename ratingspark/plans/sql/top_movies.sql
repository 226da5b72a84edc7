-- The ten catalogued movies with the highest weighted score.
WITH scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS weighted_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
)
SELECT CAST(row_number() OVER (ORDER BY round(weighted_score, 9) DESC, movie_id) AS INTEGER)
           AS rank,
       movie_id, title, n_ratings, mean_rating, weighted_score, genres
FROM scores JOIN movies USING (movie_id)
QUALIFY rank <= 10
