-- The five earliest ratings, with ties broken by the other columns.
SELECT CAST(row_number() OVER (
           ORDER BY rated_at NULLS LAST, user_id NULLS LAST, movie_id NULLS LAST, rating NULLS LAST
       ) AS INTEGER) AS row_no,
       user_id, movie_id, rating, rated_at
FROM ratings
QUALIFY row_no <= 5
