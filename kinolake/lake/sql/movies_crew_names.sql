WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
)
SELECT nconst AS imdb_name_id, primaryname AS primary_name, birthyear AS birth_year,
       deathyear AS death_year, primaryprofession AS primary_profession,
       knownfortitles AS known_for_titles
FROM name_basics
WHERE nconst IN (SELECT nconst FROM title_principals JOIN award_titles ON imdb_title_id = tconst)
