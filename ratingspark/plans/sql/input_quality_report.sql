-- The number of rows that fail each check.
WITH in_ratings AS (
    SELECT count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS null_id,
           count(ratings.movie_id) - count(movies.movie_id) AS unknown_movie,
           count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) AS repeated_row,
           count(*) - count(rating) AS null_rating,
           count(*) FILTER (rating NOT BETWEEN 0.5 AND 5 OR rating % 0.5 <> 0) AS off_scale,
           count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
               - count(DISTINCT (user_id, movie_id))
                   FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair
    FROM ratings LEFT JOIN movies USING (movie_id)
), in_tags AS (
    SELECT count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS null_id,
           count(movie_tags.movie_id) - count(movies.movie_id) AS unknown_movie,
           count(*) - count(DISTINCT (user_id, movie_id, tag, tagged_at)) AS repeated_row
    FROM movie_tags LEFT JOIN movies USING (movie_id)
), in_movies AS (
    SELECT count(*) - count(title) AS null_title,
           count(*) FILTER (replace(coalesce(genres, ''), '|', '') = '') AS no_genre,
           count(*) FILTER (n_with_title > 1) AS shared_title,
           count(*) - count(rated.movie_id) AS unrated
    FROM (SELECT *, count(title) OVER (PARTITION BY title) AS n_with_title FROM movies)
    LEFT JOIN (SELECT DISTINCT movie_id FROM ratings) AS rated USING (movie_id)
)
SELECT 'ratings' AS table_name, * FROM in_ratings UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'movie_tags', * FROM in_tags UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'movies', * FROM in_movies UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))
