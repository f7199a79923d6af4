WITH pairs AS (
    SELECT DISTINCT tconst, d.nconst AS director_id, p.nconst AS performer_id
    FROM title_principals d JOIN title_principals p USING (tconst)
    WHERE d.category = 'director' AND p.category IN ('actor', 'actress') AND d.nconst <> p.nconst
),
movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT director_id, performer_id, count(*) AS movie_count, min(startyear) AS first_year,
       max(startyear) AS last_year, avg(averagerating) AS mean_rating
FROM pairs JOIN movies USING (tconst) LEFT JOIN title_ratings USING (tconst)
GROUP BY ALL HAVING count(*) > 1
