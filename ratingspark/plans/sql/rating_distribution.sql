-- How often each rating value is given.
WITH counts AS (
    SELECT rating, count(user_id) AS n_user_ids, count(movie_id) AS n_movie_ids
    FROM ratings
    WHERE rating IS NOT NULL
    GROUP BY rating
)
SELECT *, round_even(1000 * n_user_ids / nullif(sum(n_user_ids) OVER (), 0), 0) / 10 AS perc_total
FROM counts
