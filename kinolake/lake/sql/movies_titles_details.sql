SELECT tconst AS imdb_title_id, a.title, originaltitle AS original_title,
       primarytitle AS primary_title, isoriginaltitle AS is_original_title, ordering, b.genres,
       language, region, overview, startyear AS start_year, runtimeminutes AS runtime,
       release_date
FROM title_basics b
JOIN title_akas a ON titleid = tconst
LEFT JOIN tmdb_raw ON imdb_id = tconst
WHERE titletype = 'movie' AND isadult = 0 AND startyear = 2021 AND region = 'US'
