WITH runs AS (
    SELECT DISTINCT make_timestamp(epoch_us(received_at))::DATE AS run_date FROM rating_updates
),
kept AS (
    SELECT * FROM title_basics LEFT JOIN title_ratings USING (tconst)
    WHERE titletype = 'movie' AND isadult = 0 AND startyear = 2021
      AND tconst IN (SELECT titleid FROM title_akas WHERE region = 'US' AND language = 'en')
),
standings AS (
    SELECT run_date, tconst, coalesce((
        SELECT u.numvotes FROM rating_updates u
        WHERE u.tconst = k.tconst AND u.numvotes IS NOT NULL
          AND make_timestamp(epoch_us(received_at)) < run_date + INTERVAL 7 HOUR
        ORDER BY observed_at DESC, update_id DESC LIMIT 1
    ), k.numvotes) AS votes
    FROM runs JOIN kept k ON true
)
SELECT run_date,
       (row_number() OVER (
           PARTITION BY run_date ORDER BY votes DESC, tconst
       ))::INT AS place,
       tconst AS imdb_title_id, votes
FROM standings WHERE votes IS NOT NULL
QUALIFY place <= 10
