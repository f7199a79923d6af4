WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
weighted AS (
    SELECT *, (numvotes * averagerating + 1000 * avg(averagerating) OVER ())
                  / (numvotes::BIGINT + 1000) AS weighted_rating
    FROM movies JOIN title_ratings USING (tconst)
    WHERE startyear IS NOT NULL AND averagerating IS NOT NULL AND numvotes > 0
)
SELECT startyear AS start_year,
       (row_number() OVER (
           PARTITION BY startyear ORDER BY weighted_rating DESC, numvotes DESC, tconst
       ))::INT AS place,
       tconst AS imdb_title_id, numvotes AS imdb_total_votes, averagerating AS imdb_avg_rating,
       weighted_rating
FROM weighted QUALIFY place <= 10
