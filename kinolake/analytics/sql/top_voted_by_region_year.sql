WITH world_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear IS NOT NULL AND region IS NOT NULL AND language = 'en'
),
title_lists AS (
    SELECT imdb_title_id, region, start_year,
           coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS title
    FROM world_titles GROUP BY ALL
)
SELECT region, start_year,
       (row_number() OVER (
           PARTITION BY region, start_year ORDER BY numvotes DESC NULLS LAST, imdb_title_id
       ))::INT AS place,
       imdb_title_id, title, numvotes AS imdb_total_votes, averagerating AS imdb_avg_rating
FROM title_lists LEFT JOIN title_ratings ON tconst = imdb_title_id
QUALIFY place <= 10
