WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
best_documents AS (
    SELECT imdb_id AS tconst, vote_count, vote_average
    FROM tmdb_raw
    WHERE vote_count > 0 AND vote_average IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY vote_count DESC, vote_average DESC) = 1
),
sources AS (
    SELECT tconst, numvotes AS votes, averagerating AS rating
    FROM title_ratings WHERE numvotes > 0 AND averagerating IS NOT NULL
    UNION ALL
    SELECT * FROM best_documents
)
SELECT tconst AS imdb_title_id, startyear AS start_year, sum(votes)::BIGINT AS total_votes,
       sum(votes * rating) / sum(votes) AS blended_rating,
       cume_dist() OVER (PARTITION BY startyear ORDER BY sum(votes)) AS vote_percentile
FROM movies JOIN sources USING (tconst)
GROUP BY tconst, startyear
