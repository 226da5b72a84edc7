-- Ten unseen movies per requested user, from the dot model or else from the leaderboard.
WITH scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS weighted_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
), users AS (
    SELECT DISTINCT user_id FROM requests WHERE user_id IS NOT NULL
), candidates AS (
    SELECT user_id, movie_id, 'model' AS source, list_dot_product(u.dot_vec, m.dot_vec) AS score
    FROM users JOIN user_vectors AS u USING (user_id), movie_vectors AS m
    UNION ALL
    SELECT user_id, movie_id, 'leaderboard', weighted_score
    FROM users ANTI JOIN user_vectors USING (user_id), scores
)
SELECT user_id,
       CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id
       ) AS INTEGER) AS rank,
       movie_id, source, score
FROM candidates SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
