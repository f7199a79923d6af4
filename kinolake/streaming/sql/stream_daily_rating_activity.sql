WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
movie_genres AS (
    SELECT DISTINCT tconst, genre
    FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM movies)
    WHERE genre <> ''
)
SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_date, genre,
       count(*) AS update_count, count(DISTINCT tconst) AS movie_count,
       avg(averagerating) AS mean_rating
FROM (SELECT DISTINCT * FROM rating_updates)
JOIN movies USING (tconst)
LEFT JOIN movie_genres USING (tconst)
GROUP BY ALL
