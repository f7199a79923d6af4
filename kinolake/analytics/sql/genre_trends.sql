WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
movie_genres AS (
    SELECT DISTINCT tconst, genre
    FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM movies)
    WHERE genre <> ''
),
genre_years AS (
    SELECT genre, startyear, count(*) AS movie_count, avg(averagerating) AS mean_rating
    FROM movies JOIN movie_genres USING (tconst) LEFT JOIN title_ratings USING (tconst)
    WHERE startyear IS NOT NULL
    GROUP BY ALL
)
SELECT genre, startyear AS start_year, movie_count,
       movie_count / (SELECT count(*) FROM movies WHERE startyear = g.startyear) AS year_share,
       mean_rating,
       (
           SELECT sum(movie_count) / 5 FROM genre_years
           WHERE genre = g.genre AND startyear BETWEEN g.startyear - 4 AND g.startyear
       ) AS five_year_mean
FROM genre_years g
