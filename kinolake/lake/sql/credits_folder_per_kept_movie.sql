WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
)
SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
FROM title_principals
WHERE tconst IN (SELECT imdb_title_id FROM award_titles)
