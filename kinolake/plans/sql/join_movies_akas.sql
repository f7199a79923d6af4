WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT tconst AS imdb_title_id, primarytitle AS primary_title, startyear AS start_year,
       ordering, a.title, region, language
FROM movies LEFT JOIN title_akas a ON titleid = tconst
