-- The title pairs whose co-watch count the delivery raises, recounted from all rows.
WITH log AS (
    SELECT user_id, movie_id, 1 AS is_old FROM ratings
    UNION ALL
    SELECT user_id, movie_id, 0 FROM new_ratings
), viewings AS (
    SELECT user_id, title, CAST(sum(is_old) AS BIGINT) AS n_old, count(*) AS n_all
    FROM log JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND title IS NOT NULL
    GROUP BY user_id, title
)
SELECT a.title AS title_a, b.title AS title_b,
       CAST(sum(a.n_old * b.n_old) AS BIGINT) AS n_before,
       CAST(sum(a.n_all * b.n_all) AS BIGINT) AS n_after
FROM viewings AS a JOIN viewings AS b USING (user_id)
WHERE a.title <= b.title
GROUP BY a.title, b.title
HAVING n_after > n_before
