WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT startyear AS start_year, count(*) AS movie_count,
       count(*) FILTER (tconst IN (
           SELECT titleid FROM title_akas WHERE language = 'en' AND region IS NOT NULL
       )) AS with_english_title,
       count(*) FILTER (tconst IN (
           SELECT tconst FROM title_ratings WHERE averagerating IS NOT NULL
       )) AS with_rating,
       count(*) FILTER (tconst IN (
           SELECT tconst FROM title_principals
       )) AS with_credits,
       count(*) FILTER (tconst IN (
           SELECT imdb_id FROM tmdb_raw
       )) AS with_document,
       count(*) FILTER (tconst IN (
           SELECT imdb_id FROM tmdb_raw WHERE revenue > 0
       )) AS with_revenue
FROM movies GROUP BY startyear
