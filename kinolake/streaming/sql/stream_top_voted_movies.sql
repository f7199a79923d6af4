WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
newest AS (
    SELECT * FROM rating_updates WHERE numvotes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
),
standings AS (
    SELECT DISTINCT region, tconst, coalesce(u.numvotes, r.numvotes) AS votes
    FROM movies
    JOIN title_akas ON titleid = tconst
    LEFT JOIN title_ratings r USING (tconst)
    LEFT JOIN newest u USING (tconst)
    WHERE startyear = 2021 AND region IS NOT NULL AND language = 'en'
)
SELECT region,
       (row_number() OVER (
           PARTITION BY region ORDER BY votes DESC, tconst
       ))::INT AS place,
       tconst AS imdb_title_id, votes
FROM standings WHERE votes IS NOT NULL
QUALIFY place <= 10
