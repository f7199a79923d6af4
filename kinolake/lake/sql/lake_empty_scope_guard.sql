WITH world_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear IS NOT NULL AND region IS NOT NULL AND language = 'en'
),
sizes AS (
    SELECT run_no, count(imdb_title_id) AS n
    FROM (VALUES (1, 2021, 'US'), (2, 1800, 'US'), (3, 2021, 'US OR TRUE'), (4, 2020, 'US'))
        runs(run_no, start_year, region)
    LEFT JOIN world_titles USING (start_year, region)
    GROUP BY run_no
)
SELECT run_no, n > 0 AS accepted,
       coalesce(last_value(nullif(n, 0) IGNORE NULLS) OVER (ORDER BY run_no), 0) AS stored_rows
FROM sizes
