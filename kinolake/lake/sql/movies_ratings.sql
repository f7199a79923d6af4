WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
)
SELECT imdb_title_id, t.title, region, language, start_year, numvotes AS imdb_total_votes,
       averagerating AS imdb_avg_rating, vote_count AS tmdb_total_votes,
       vote_average AS tmdb_avg_rating
FROM award_titles t
LEFT JOIN title_ratings ON tconst = imdb_title_id
LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
