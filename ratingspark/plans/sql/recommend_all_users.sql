-- Each model user's ten best unseen movies, found by scoring every candidate.
WITH scored AS (
    SELECT user_id, movie_id, list_dot_product(u.dot_vec, m.dot_vec) AS prediction
    FROM user_vectors AS u, movie_vectors AS m SEMI JOIN movies USING (movie_id)
), unseen AS (
    SELECT * FROM scored ANTI JOIN ratings USING (user_id, movie_id)
), cutoffs AS (
    SELECT user_id, list_min(max(prediction, 10)) AS tenth_best FROM unseen GROUP BY user_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER)
           AS rank,
       movie_id, title, prediction
FROM unseen JOIN cutoffs USING (user_id) JOIN movies USING (movie_id)
WHERE prediction >= tenth_best
QUALIFY rank <= 10
