WITH world_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear IS NOT NULL AND region IS NOT NULL AND language = 'en'
),
world_ratings AS (
    SELECT imdb_title_id, t.title, region, language, start_year, numvotes AS imdb_total_votes,
           averagerating AS imdb_avg_rating, vote_count AS tmdb_total_votes,
           vote_average AS tmdb_avg_rating
    FROM world_titles t
    LEFT JOIN title_ratings ON tconst = imdb_title_id
    LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
newest_readings AS (
    SELECT * FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
)
SELECT f.* REPLACE (
    if(u.tconst IS NULL, imdb_total_votes, numvotes) AS imdb_total_votes,
    if(u.tconst IS NULL, imdb_avg_rating, averagerating) AS imdb_avg_rating
)
FROM world_ratings f LEFT JOIN newest_readings u ON u.tconst = imdb_title_id AND start_year = 2021
WHERE region = 'US'
