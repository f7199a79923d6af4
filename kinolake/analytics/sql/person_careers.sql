WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
crew AS (
    SELECT DISTINCT tconst, nconst FROM title_principals JOIN movies USING (tconst)
),
filmography AS (
    SELECT *, startyear - lag(startyear, 1, startyear) OVER (
                  PARTITION BY nconst ORDER BY startyear NULLS LAST
              ) AS pause
    FROM crew JOIN movies USING (tconst) LEFT JOIN title_ratings USING (tconst)
)
SELECT nconst AS imdb_name_id, primaryname AS primary_name, count(*) AS movie_count,
       min(startyear) AS first_year, max(startyear) AS last_year, max(pause) AS longest_break,
       avg(averagerating) AS mean_rating,
       first(tconst ORDER BY numvotes DESC NULLS LAST, tconst) AS top_title_id
FROM filmography LEFT JOIN name_basics USING (nconst)
GROUP BY ALL
