-- Each rating value's count and share in every month, once all ratings have arrived.
WITH counts AS (
    SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month_start, rating, count(*) AS n_ratings
    FROM ratings
    WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       round_even(1000 * n_ratings / sum(n_ratings) OVER (PARTITION BY month_start), 0) / 10
           AS perc_of_month
FROM counts
