WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
money AS (
    SELECT imdb_id AS tconst, max(revenue) FILTER (revenue > 0) AS revenue,
           max(budget) FILTER (budget > 0) AS budget
    FROM tmdb_raw GROUP BY imdb_id
)
SELECT tconst AS imdb_title_id, startyear AS start_year, revenue, budget,
       revenue - budget AS profit, revenue / budget AS multiple,
       (rank() OVER (
           PARTITION BY startyear ORDER BY revenue - budget DESC
       ))::INT AS profit_place
FROM movies JOIN money USING (tconst)
WHERE startyear IS NOT NULL AND revenue IS NOT NULL AND budget IS NOT NULL
