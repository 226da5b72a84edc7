-- Each catalogued movie's ten tags with the most users.
WITH tidied AS (
    SELECT movie_id, user_id, lower(trim(tag, ' ')) AS tag
    FROM movie_tags JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL
), counts AS (
    SELECT movie_id, tag, count(DISTINCT user_id) AS n_users
    FROM tidied
    WHERE tag <> ''
    GROUP BY movie_id, tag
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag) AS INTEGER)
           AS rank,
       tag, n_users
FROM counts
QUALIFY rank <= 10
