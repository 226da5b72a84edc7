-- The size of each split, and its rows whose user or movie has no train row.
WITH labelled AS (
    SELECT user_id, movie_id, rating,
           CASE WHEN md5('42:' || user_id || ':' || movie_id) < '33333333' THEN 'test'
                WHEN md5('43:' || user_id || ':' || movie_id) < '33333333' THEN 'validation'
                ELSE 'train' END AS split
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
), marked AS (
    SELECT *,
           bool_or(split = 'train') OVER (PARTITION BY user_id)
               AND bool_or(split = 'train') OVER (PARTITION BY movie_id) AS is_warm
    FROM labelled
)
SELECT split,
       count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating,
       max(rating) AS max_rating,
       count(*) FILTER (NOT is_warm) AS n_cold_rows
FROM marked
GROUP BY split
