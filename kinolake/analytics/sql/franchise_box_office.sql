WITH members AS (
    SELECT DISTINCT imdb_id AS tconst, belongs_to_collection.id AS collection_id FROM tmdb_raw
),
movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
money AS (
    SELECT imdb_id AS tconst, max(revenue) FILTER (revenue > 0) AS revenue,
           max(budget) FILTER (budget > 0) AS budget
    FROM tmdb_raw GROUP BY imdb_id
)
SELECT collection_id, count(*) AS movie_count, min(startyear) AS first_year,
       max(startyear) AS last_year, sum(revenue)::BIGINT AS total_revenue,
       last(averagerating ORDER BY startyear, tconst) FILTER (averagerating IS NOT NULL)
           - first(averagerating ORDER BY startyear, tconst) FILTER (averagerating IS NOT NULL)
           AS rating_change
FROM members
JOIN movies USING (tconst)
JOIN money USING (tconst)
LEFT JOIN title_ratings USING (tconst)
WHERE collection_id IS NOT NULL AND startyear IS NOT NULL
GROUP BY collection_id HAVING count(*) > 1
