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
slice AS (
    SELECT *, row_number() OVER (PARTITION BY imdb_title_id) AS copy
    FROM world_ratings WHERE region = 'GB' AND start_year BETWEEN 2012 AND 2021
)
SELECT start_year, count(*) AS fact_rows, count(DISTINCT imdb_title_id) AS movie_count,
       (sum(imdb_total_votes) FILTER (copy = 1))::BIGINT AS total_votes,
       avg(imdb_avg_rating) FILTER (copy = 1) AS mean_rating
FROM slice GROUP BY start_year
