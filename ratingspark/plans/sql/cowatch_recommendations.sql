-- For each user, the ten unseen movies that the neighbours of their watched movies vote for most.
WITH watched AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL
), neighbours AS (
    SELECT one.movie_id, other.movie_id AS neighbour, count(*) AS overlap
    FROM watched AS one JOIN watched AS other USING (user_id)
    WHERE one.movie_id <> other.movie_id
    GROUP BY one.movie_id, other.movie_id
    QUALIFY row_number() OVER (PARTITION BY one.movie_id ORDER BY overlap DESC, neighbour) <= 10
), votes AS (
    SELECT user_id, neighbour AS movie_id, CAST(sum(overlap) AS BIGINT) AS score
    FROM watched JOIN neighbours USING (movie_id)
    GROUP BY user_id, neighbour
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
           AS rank,
       movie_id, score
FROM votes ANTI JOIN watched USING (user_id, movie_id)
QUALIFY rank <= 10
