WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT startyear AS start_year, category,
       (row_number() OVER (
           PARTITION BY startyear, category ORDER BY sum(numvotes) DESC, nconst
       ))::INT AS place,
       nconst AS imdb_name_id, primaryname AS primary_name, count(*) AS movie_count,
       sum(numvotes)::BIGINT AS total_votes
FROM (SELECT DISTINCT tconst, nconst, category FROM title_principals WHERE category IS NOT NULL)
JOIN movies USING (tconst)
JOIN title_ratings USING (tconst)
LEFT JOIN name_basics USING (nconst)
WHERE startyear IS NOT NULL AND numvotes IS NOT NULL
GROUP BY startyear, category, nconst, primaryname
QUALIFY place <= 5
