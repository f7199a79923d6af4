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
studios AS (
    SELECT DISTINCT imdb_id AS tconst, unnest(production_companies).id AS studio_id FROM tmdb_raw
)
SELECT startyear AS start_year, studio_id, count(*) AS movie_count,
       sum(revenue)::BIGINT AS total_revenue, sum(revenue) / year_revenue AS revenue_share
FROM (SELECT *, sum(revenue) OVER (PARTITION BY startyear) AS year_revenue FROM earners)
JOIN studios USING (tconst)
WHERE studio_id IS NOT NULL
GROUP BY startyear, studio_id, year_revenue
