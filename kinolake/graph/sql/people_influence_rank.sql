WITH RECURSIVE movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
crew AS (
    SELECT DISTINCT tconst, nconst FROM title_principals JOIN movies USING (tconst)
),
scores AS (
    SELECT 0 AS step, nconst, count(*) AS movie_count, 1::DOUBLE AS influence FROM crew GROUP BY nconst
    UNION ALL
    SELECT step + 1, nconst, count(*), 0.15 + 0.85 * sum(total / people)
    FROM crew JOIN (
        SELECT step, tconst, sum(influence / movie_count) AS total, count(*) AS people
        FROM crew JOIN scores USING (nconst) WHERE step < 10 GROUP BY step, tconst
    ) USING (tconst)
    GROUP BY step, nconst
)
SELECT nconst AS imdb_name_id, movie_count, influence FROM scores WHERE step = 10
