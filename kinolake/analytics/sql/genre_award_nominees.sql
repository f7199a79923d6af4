WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
movie_genres AS (
    SELECT DISTINCT tconst, genre
    FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM movies)
    WHERE genre <> ''
)
SELECT startyear AS start_year, genre, tconst AS imdb_title_id,
       (rank() OVER (
           PARTITION BY startyear, genre ORDER BY numvotes DESC
       ))::INT AS place,
       primarytitle AS primary_title, numvotes AS imdb_total_votes
FROM movies JOIN movie_genres USING (tconst) JOIN title_ratings USING (tconst)
WHERE startyear IS NOT NULL AND numvotes IS NOT NULL
QUALIFY place <= 5
