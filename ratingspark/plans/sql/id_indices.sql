-- Each user's and each movie's position among the ids of its side.
WITH ids AS (
    SELECT 'user' AS side, user_id AS entity_id FROM ratings
    UNION
    SELECT 'movie', movie_id FROM ratings
)
SELECT *, row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1 AS dense_index
FROM ids
WHERE entity_id IS NOT NULL
