-- The users who watched each requested title, and how often they did.
SELECT title, user_id, count(*) AS n_viewings
FROM ratings JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL AND title IN (SELECT title FROM requests)
GROUP BY title, user_id
