-- The non-zero cells of the train and the test matrix.
WITH indexed AS (
    SELECT user_id, movie_id, rating,
           dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 AS user_index,
           dense_rank() OVER (ORDER BY movie_id NULLS LAST) - 1 AS movie_index
    FROM ratings
)
SELECT user_index, movie_index,
       CASE WHEN md5('42:' || user_id || ':' || movie_id) < '33333333' THEN 'test' ELSE 'train' END
           AS split,
       max(rating) AS rating
FROM indexed
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
HAVING max(rating) <> 0
