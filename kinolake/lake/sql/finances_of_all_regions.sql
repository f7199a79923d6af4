WITH year_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region IS NOT NULL AND language = 'en'
)
SELECT imdb_title_id, t.title, language, region, start_year, revenue, budget
FROM year_titles t LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
