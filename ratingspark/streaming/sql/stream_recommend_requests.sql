-- The ten best movies for each request of a user that the saved dot model knows.
WITH scored AS (
    SELECT request_id, user_id, movie_id, title,
           list_dot_product(u.dot_vec, m.dot_vec) AS prediction
    FROM (SELECT DISTINCT request_id, user_id FROM requests) JOIN user_vectors AS u USING (user_id),
         movie_vectors AS m JOIN movies USING (movie_id)
)
SELECT request_id,
       CAST(row_number() OVER (
           PARTITION BY request_id ORDER BY prediction DESC, movie_id
       ) AS INTEGER) AS rank,
       user_id, movie_id, title, prediction
FROM scored
QUALIFY rank <= 10
