WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
),
award_finances AS (
    SELECT imdb_title_id, t.title, language, region, start_year, revenue, budget
    FROM award_titles t LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
)
SELECT imdb_title_id,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS title,
       revenue, budget, region, language, start_year
FROM award_finances
WHERE revenue IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC, imdb_title_id, budget NULLS LAST
LIMIT 10
