WITH world_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear IS NOT NULL AND region IS NOT NULL AND language = 'en'
)
SELECT DISTINCT imdb_title_id FROM world_titles
