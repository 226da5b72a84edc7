-- Each user's ten best unseen movies in the genre named by most of the movies they watched.
WITH scores AS (
    SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 30 * (SELECT avg(rating) FROM ratings)) / (count(rating) + 30)
               AS weighted_score
    FROM ratings
    GROUP BY movie_id
    HAVING count(rating) > 30
), names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
), watched AS (
    SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL
), favourites AS (
    SELECT user_id, genre
    FROM watched JOIN names USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id,
       CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY round(weighted_score, 9) DESC, movie_id
       ) AS INTEGER) AS rank,
       genre, movie_id, weighted_score
FROM favourites
JOIN names USING (genre)
JOIN scores USING (movie_id)
ANTI JOIN watched USING (user_id, movie_id)
QUALIFY rank <= 10
