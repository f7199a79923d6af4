WITH kept AS (
    SELECT * FROM title_basics LEFT JOIN title_ratings USING (tconst)
    WHERE titletype = 'movie' AND isadult = 0 AND startyear = 2021
      AND tconst IN (SELECT titleid FROM title_akas WHERE region = 'US' AND language = 'en')
)
SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
FROM title_principals
WHERE tconst IN (SELECT tconst FROM kept ORDER BY numvotes DESC NULLS LAST, tconst LIMIT 50)
