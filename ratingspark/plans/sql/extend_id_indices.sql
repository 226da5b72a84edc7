-- Positions for the old ids of each side, followed by those that only the delivery has.
WITH ids AS (
    SELECT 'user' AS side, user_id AS entity_id, false AS is_new FROM ratings
    UNION SELECT 'movie', movie_id, false FROM ratings
    UNION SELECT 'user', user_id, true FROM new_ratings
    UNION SELECT 'movie', movie_id, true FROM new_ratings
), marked AS (
    SELECT side, entity_id, bool_and(is_new) AS is_new
    FROM ids
    WHERE entity_id IS NOT NULL
    GROUP BY side, entity_id
)
SELECT side, entity_id,
       row_number() OVER (PARTITION BY side ORDER BY is_new, entity_id) - 1 AS dense_index,
       is_new
FROM marked
