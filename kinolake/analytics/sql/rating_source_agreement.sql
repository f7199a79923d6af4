WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
best_documents AS (
    SELECT imdb_id AS tconst, vote_count, vote_average
    FROM tmdb_raw
    WHERE vote_count > 0 AND vote_average IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY vote_count DESC, vote_average DESC) = 1
)
SELECT startyear AS start_year, count(*) AS movie_count, avg(averagerating) AS imdb_mean,
       avg(vote_average) AS tmdb_mean, avg(abs(averagerating - vote_average)) AS mean_gap,
       if(count(*) >= 10 AND count(DISTINCT averagerating) > 1 AND count(DISTINCT vote_average) > 1,
          corr(averagerating, vote_average), NULL) AS correlation
FROM movies JOIN title_ratings USING (tconst) JOIN best_documents USING (tconst)
WHERE startyear IS NOT NULL AND averagerating IS NOT NULL
GROUP BY startyear
