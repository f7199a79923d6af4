WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT tconst AS imdb_title_id, region, title, language,
       count(DISTINCT title) OVER (PARTITION BY tconst, region) AS title_count
FROM movies JOIN title_akas ON titleid = tconst
WHERE region IS NOT NULL AND title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tconst, region
    ORDER BY types IS NOT DISTINCT FROM 'working', language IS DISTINCT FROM 'en', ordering
) = 1
