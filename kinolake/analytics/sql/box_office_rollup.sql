WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
money AS (
    SELECT imdb_id AS tconst, max(revenue) FILTER (revenue > 0) AS revenue,
           max(budget) FILTER (budget > 0) AS budget
    FROM tmdb_raw GROUP BY imdb_id
),
earners AS (
    SELECT tconst, startyear, (floor(startyear / 10) * 10)::INT AS decade, revenue
    FROM movies JOIN money USING (tconst)
    WHERE startyear IS NOT NULL AND revenue IS NOT NULL
),
movie_genres AS (
    SELECT DISTINCT tconst, genre
    FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM movies)
    WHERE genre <> ''
)
SELECT if(decade IS NULL, 'genre', 'genre_decade') AS grain, genre, decade, count(*) AS movie_count,
       sum(revenue)::BIGINT AS total_revenue, max(revenue) AS top_revenue
FROM earners JOIN movie_genres USING (tconst)
GROUP BY genre, ROLLUP (decade)
UNION ALL
SELECT if(decade IS NULL, 'all', 'decade'), NULL, decade, count(*), sum(revenue)::BIGINT,
       max(revenue)
FROM earners
GROUP BY ROLLUP (decade) HAVING count(*) > 0
