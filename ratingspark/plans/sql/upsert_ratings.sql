-- Each pair's highest rating after the delivery, and what the delivery did to it.
WITH log AS (
    SELECT user_id, movie_id, rating, true AS is_old FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, false FROM new_ratings
)
SELECT user_id, movie_id, max(rating) AS rating,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted'
            WHEN max(rating) IS DISTINCT FROM max(rating) FILTER (is_old) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM log
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id
