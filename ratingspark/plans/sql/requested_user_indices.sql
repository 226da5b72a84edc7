-- The matrix row of each requested user who has a train rating.
WITH indexed AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 AS user_index FROM ratings
)
SELECT DISTINCT user_id, user_index
FROM indexed
WHERE user_id IN (SELECT user_id FROM requests)
  AND rating IS NOT NULL
  AND NOT md5('42:' || user_id || ':' || movie_id) < '33333333'
