WITH pairs AS (
    SELECT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear IS NOT NULL AND region IS NOT NULL
)
SELECT 'both' AS scope, count(*) AS aka_rows,
       count(DISTINCT [imdb_title_id, title, region]) FILTER (language = 'en') AS title_rows,
       count(DISTINCT imdb_title_id) FILTER (language = 'en') AS movie_count
FROM pairs WHERE start_year = 2021 AND region = 'US'
UNION ALL
SELECT 'year' AS scope, count(*) AS aka_rows,
       count(DISTINCT [imdb_title_id, title, region]) FILTER (language = 'en') AS title_rows,
       count(DISTINCT imdb_title_id) FILTER (language = 'en') AS movie_count
FROM pairs WHERE start_year = 2021
UNION ALL
SELECT 'region' AS scope, count(*) AS aka_rows,
       count(DISTINCT [imdb_title_id, title, region]) FILTER (language = 'en') AS title_rows,
       count(DISTINCT imdb_title_id) FILTER (language = 'en') AS movie_count
FROM pairs WHERE region = 'US'
UNION ALL
SELECT 'none' AS scope, count(*) AS aka_rows,
       count(DISTINCT [imdb_title_id, title, region]) FILTER (language = 'en') AS title_rows,
       count(DISTINCT imdb_title_id) FILTER (language = 'en') AS movie_count
FROM pairs
