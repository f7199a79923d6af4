WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
money AS (
    SELECT imdb_id AS tconst, max(revenue) FILTER (revenue > 0) AS revenue,
           max(budget) FILTER (budget > 0) AS budget
    FROM tmdb_raw GROUP BY imdb_id
),
dates AS (
    SELECT imdb_id AS tconst, min(try_cast(release_date AS DATE)) AS released
    FROM tmdb_raw
    WHERE regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
    GROUP BY imdb_id
)
SELECT (year(released) // 10 * 10)::INT AS decade, month(released)::INT AS release_month,
       count(*) AS movie_count, sum(revenue)::BIGINT AS total_revenue,
       median(revenue)::DOUBLE AS median_revenue
FROM movies JOIN money USING (tconst) JOIN dates USING (tconst)
WHERE revenue IS NOT NULL AND released IS NOT NULL
GROUP BY ALL
