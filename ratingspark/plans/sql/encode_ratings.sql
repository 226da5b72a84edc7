-- Every rating that has both ids, with their dense positions.
WITH indexed AS (
    SELECT user_id, movie_id, rating,
           dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 AS user_index,
           dense_rank() OVER (ORDER BY movie_id NULLS LAST) - 1 AS movie_index
    FROM ratings
)
SELECT * FROM indexed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
