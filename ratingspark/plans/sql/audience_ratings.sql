-- Everything rated by the audience of the most watched title, once per viewing of that title.
WITH rated AS (
    SELECT user_id, movie_id, rating, title
    FROM ratings JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL
), seed AS (
    SELECT title FROM rated WHERE title IS NOT NULL
    GROUP BY title ORDER BY count(*) DESC, title LIMIT 1
), audience AS (
    SELECT title AS seed_title, user_id FROM rated JOIN seed USING (title)
)
SELECT seed_title, user_id, movie_id, rating, title
FROM audience JOIN rated USING (user_id)
