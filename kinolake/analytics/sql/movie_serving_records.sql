WITH billed AS (
    SELECT tconst, nconst, primaryname AS name, category = 'director' AS directs,
           min(ordering) AS billing
    FROM title_principals JOIN name_basics USING (nconst)
    WHERE category IN ('director', 'actor', 'actress') AND primaryname IS NOT NULL
    GROUP BY ALL
),
movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
money AS (
    SELECT imdb_id AS tconst, max(revenue) FILTER (revenue > 0) AS revenue,
           max(budget) FILTER (budget > 0) AS budget
    FROM tmdb_raw GROUP BY imdb_id
)
SELECT m.tconst AS imdb_title_id, primarytitle AS primary_title, startyear AS start_year,
       numvotes AS imdb_total_votes, averagerating AS imdb_avg_rating, revenue, budget,
       coalesce((
           SELECT list_sort(list_distinct(list(region))) FROM title_akas WHERE titleid = m.tconst
       ), []) AS regions,
       coalesce((
           SELECT list(name ORDER BY billing) FROM billed WHERE tconst = m.tconst AND directs
       ), []) AS director_names,
       coalesce((
           SELECT list(name ORDER BY billing) FROM billed WHERE tconst = m.tconst AND NOT directs
       ), []) AS cast_names
FROM movies m LEFT JOIN title_ratings USING (tconst) LEFT JOIN money USING (tconst)
