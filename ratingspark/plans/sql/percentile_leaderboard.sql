-- All movies ranked on one rating per user, with the 70th percentile of counts as the threshold.
WITH highest AS (
    SELECT movie_id, max(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY user_id, movie_id
), stats AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM highest
    GROUP BY movie_id
), scores AS (
    SELECT *,
           (SELECT round(quantile_cont(n_ratings, 0.7), 1) FROM stats) AS threshold,
           (SELECT avg(rating) FROM highest) AS overall
    FROM stats
), listed AS (
    SELECT movie_id, n_ratings, mean_rating, threshold,
           (n_ratings * mean_rating + threshold * overall) / (n_ratings + threshold)
               AS weighted_score
    FROM scores JOIN movies USING (movie_id)
    WHERE n_ratings > threshold
)
SELECT CAST(row_number() OVER (ORDER BY round(weighted_score, 9) DESC, movie_id) AS INTEGER)
           AS rank,
       *
FROM listed
