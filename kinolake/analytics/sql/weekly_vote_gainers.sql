WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
closings AS (
    SELECT tconst, date_trunc('week', make_timestamp(epoch_us(observed_at)))::DATE AS week_start,
           first(numvotes ORDER BY observed_at DESC, update_id DESC) AS closing_votes
    FROM rating_updates JOIN movies USING (tconst)
    WHERE numvotes IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT *, closing_votes::BIGINT - coalesce(
        lag(closing_votes) OVER (PARTITION BY tconst ORDER BY week_start), numvotes, 0
    ) AS gain
    FROM closings LEFT JOIN title_ratings USING (tconst)
)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY gain DESC, tconst
       ))::INT AS place,
       tconst AS imdb_title_id, closing_votes, gain
FROM gains QUALIFY place <= 10
