-- For each requested title, the ten titles that its audience watched most.
WITH viewings AS (
    SELECT user_id, title, count(*) AS n
    FROM ratings JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND title IS NOT NULL
    GROUP BY user_id, title
), counts AS (
    SELECT seed.title AS seed_title, other.title, CAST(sum(seed.n * other.n) AS BIGINT) AS n_watched
    FROM viewings AS seed JOIN viewings AS other USING (user_id)
    WHERE seed.title IN (SELECT title FROM requests)
    GROUP BY seed.title, other.title
)
SELECT seed_title,
       CAST(row_number() OVER (PARTITION BY seed_title ORDER BY n_watched DESC, title) AS INTEGER)
           AS rank,
       title, n_watched,
       round_even(1000 * n_watched / max(n_watched) OVER (PARTITION BY seed_title), 0) / 10
           AS perc_who_watched
FROM counts
QUALIFY rank <= 10
