-- Every complete rating, with the split that the hash of its pair assigns.
SELECT user_id, movie_id, rating,
       CASE WHEN md5('42:' || user_id || ':' || movie_id) < '33333333' THEN 'test'
            WHEN md5('43:' || user_id || ':' || movie_id) < '33333333' THEN 'validation'
            ELSE 'train' END AS split
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
