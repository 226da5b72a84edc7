-- The weighted score of every catalogued movie with more than 30 ratings.
WITH scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS weighted_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
)
SELECT movie_id, title, n_ratings, mean_rating, weighted_score, genres
FROM scores JOIN movies USING (movie_id)
