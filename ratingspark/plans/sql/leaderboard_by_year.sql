-- The top ten as it stood at the end of every year that has ratings.
WITH dated AS (
    SELECT movie_id, rating, CAST(year(rated_at) AS INTEGER) AS rating_year
    FROM ratings
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
), so_far AS (
    SELECT as_of_year, movie_id, rating
    FROM dated
    JOIN (SELECT DISTINCT rating_year AS as_of_year FROM dated) ON rating_year <= as_of_year
), priors AS (
    SELECT as_of_year, avg(rating) AS overall FROM so_far GROUP BY as_of_year
), scores AS (
    SELECT as_of_year, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * overall) / (count(*) + 30) AS weighted_score
    FROM so_far JOIN priors USING (as_of_year) JOIN movies USING (movie_id)
    GROUP BY as_of_year, movie_id, overall
    HAVING count(*) > 30
)
SELECT as_of_year,
       CAST(row_number() OVER (
           PARTITION BY as_of_year ORDER BY round(weighted_score, 9) DESC, movie_id
       ) AS INTEGER) AS rank,
       movie_id, n_ratings, mean_rating, weighted_score
FROM scores
QUALIFY rank <= 10
