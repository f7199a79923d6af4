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
)
SELECT imdb_title_id,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS title,
       imdb_total_votes, imdb_avg_rating, region, language, start_year
FROM world_ratings
GROUP BY ALL
