-- The weighted scores after the delivery and before it, both recomputed from all rows.
WITH log AS (
    SELECT movie_id, rating FROM ratings
    UNION ALL
    SELECT movie_id, rating FROM new_ratings
), current_scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM log)) / (count(rating) + 30)
               AS weighted_score
    FROM log
    GROUP BY movie_id
    HAVING count(rating) > 30
), previous_scores AS (
    SELECT movie_id,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS previous_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
)
SELECT movie_id, n_ratings, mean_rating, weighted_score, previous_score
FROM current_scores JOIN movies USING (movie_id) LEFT JOIN previous_scores USING (movie_id)
