-- How many of the movies that users watched next were on their lists of ten.
WITH scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS weighted_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
), targets AS (
    SELECT DISTINCT user_id, movie_id
    FROM new_ratings
    SEMI JOIN movies USING (movie_id)
    SEMI JOIN user_vectors USING (user_id)
    ANTI JOIN ratings USING (user_id, movie_id)
), users AS (
    SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id
), candidates AS (
    SELECT 'dot' AS method, user_id, movie_id, list_dot_product(u.dot_vec, m.dot_vec) AS score
    FROM users JOIN user_vectors AS u USING (user_id), movie_vectors AS m
    UNION ALL
    SELECT 'leaderboard', user_id, movie_id, weighted_score FROM users, scores
), lists AS (
    SELECT method, user_id, movie_id
    FROM candidates SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY method, user_id ORDER BY round(score, 9) DESC, movie_id
    ) <= 10
), totals AS (
    SELECT method, (SELECT count(*) FROM users) AS n_users, count(user_id) AS n_hits,
           coalesce(sum(1 / n_targets), 0) AS recall_sum
    FROM (VALUES ('dot'), ('leaderboard')) AS methods (method)
    LEFT JOIN (
        SELECT * FROM lists JOIN targets USING (user_id, movie_id) JOIN users USING (user_id)
    ) USING (method)
    GROUP BY method
)
SELECT method, n_users, n_hits,
       n_hits / nullif(10 * n_users, 0) AS precision_at_10,
       recall_sum / nullif(n_users, 0) AS recall_at_10
FROM totals
