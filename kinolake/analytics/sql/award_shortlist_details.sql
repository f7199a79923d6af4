WITH kept AS (
    SELECT * FROM title_basics LEFT JOIN title_ratings USING (tconst)
    WHERE titletype = 'movie' AND isadult = 0 AND startyear = 2021
      AND tconst IN (SELECT titleid FROM title_akas WHERE region = 'US' AND language = 'en')
),
winners AS (
    SELECT *, (row_number() OVER (ORDER BY numvotes DESC NULLS LAST, tconst))::INT AS place
    FROM kept QUALIFY place <= 10
)
SELECT place, w.tconst AS imdb_title_id, primarytitle AS primary_title, genres,
       runtimeminutes AS runtime,
       (
           SELECT overview FROM tmdb_raw WHERE imdb_id = w.tconst
           ORDER BY length(overview) DESC NULLS LAST, overview LIMIT 1
       ) AS overview,
       ordering, nconst AS imdb_name_id, category, primaryname AS primary_name,
       birthyear AS birth_year
FROM winners w
LEFT JOIN (SELECT DISTINCT * FROM title_principals) USING (tconst)
LEFT JOIN name_basics USING (nconst)
