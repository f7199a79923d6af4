WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT tconst AS imdb_title_id, primarytitle AS primary_title, startyear AS start_year,
       vote_count AS tmdb_total_votes, vote_average AS tmdb_avg_rating,
       averagerating AS imdb_avg_rating, numvotes AS imdb_total_votes
FROM movies LEFT JOIN title_ratings USING (tconst) LEFT JOIN tmdb_raw ON imdb_id = tconst
