WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT region, startyear AS start_year,
       trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS plain_title,
       count(DISTINCT tconst) AS movie_count, list_sort(list(DISTINCT tconst)) AS imdb_title_ids
FROM movies JOIN title_akas ON titleid = tconst
WHERE startyear IS NOT NULL AND region IS NOT NULL AND plain_title <> ''
GROUP BY ALL HAVING movie_count > 1
