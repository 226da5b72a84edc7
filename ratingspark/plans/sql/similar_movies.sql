-- Each movie's ten nearest other movies by the cosine of their dot vectors.
WITH vectors AS (
    SELECT movie_id, dot_vec, sqrt(list_dot_product(dot_vec, dot_vec)) AS length
    FROM movie_vectors JOIN movies USING (movie_id)
    WHERE length > 0
), cosines AS (
    SELECT one.movie_id, other.movie_id AS similar_movie_id,
           list_dot_product(one.dot_vec, other.dot_vec) / (one.length * other.length) AS cosine
    FROM vectors AS one JOIN vectors AS other ON one.movie_id <> other.movie_id
)
SELECT movie_id,
       CAST(row_number() OVER (
           PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, similar_movie_id
       ) AS INTEGER) AS rank,
       similar_movie_id, cosine
FROM cosines
QUALIFY rank <= 10
