WITH world_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear IS NOT NULL AND region IS NOT NULL AND language = 'en'
),
world_details AS (
    SELECT tconst AS imdb_title_id, a.title, originaltitle AS original_title,
           primarytitle AS primary_title, isoriginaltitle AS is_original_title, ordering, b.genres,
           language, region, overview, startyear AS start_year, runtimeminutes AS runtime,
           release_date
    FROM title_basics b
    JOIN title_akas a ON titleid = tconst
    LEFT JOIN tmdb_raw ON imdb_id = tconst
    WHERE titletype = 'movie' AND isadult = 0 AND startyear IS NOT NULL AND region IS NOT NULL
),
world_ratings AS (
    SELECT imdb_title_id, t.title, region, language, start_year, numvotes AS imdb_total_votes,
           averagerating AS imdb_avg_rating, vote_count AS tmdb_total_votes,
           vote_average AS tmdb_avg_rating
    FROM world_titles t
    LEFT JOIN title_ratings ON tconst = imdb_title_id
    LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
world_finances AS (
    SELECT imdb_title_id, t.title, language, region, start_year, revenue, budget
    FROM world_titles t LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
world_credits AS (
    SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
    FROM title_principals
    WHERE tconst IN (SELECT imdb_title_id FROM world_titles)
),
world_people AS (
    SELECT nconst AS imdb_name_id, primaryname AS primary_name, birthyear AS birth_year,
           deathyear AS death_year, primaryprofession AS primary_profession,
           knownfortitles AS known_for_titles
    FROM name_basics
    WHERE nconst IN (SELECT nconst FROM title_principals JOIN world_titles ON imdb_title_id = tconst)
)
SELECT 'movies_titles' AS table_name, region, start_year, count(*) AS row_count
FROM world_titles GROUP BY ALL
UNION ALL
SELECT 'tmdb_movies', NULL, NULL, count(*) FROM tmdb_raw
UNION ALL
SELECT 'movies_titles_details' AS table_name, region, start_year, count(*) AS row_count
FROM world_details GROUP BY ALL
UNION ALL
SELECT 'movies_ratings' AS table_name, region, start_year, count(*) AS row_count
FROM world_ratings GROUP BY ALL
UNION ALL
SELECT 'movies_finances' AS table_name, region, start_year, count(*) AS row_count
FROM world_finances GROUP BY ALL
UNION ALL
SELECT 'movies_principal_crew', NULL, NULL, count(*) FROM world_credits
UNION ALL
SELECT 'movies_crew_names', NULL, NULL, count(*) FROM world_people
