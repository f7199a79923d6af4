SELECT tconst AS imdb_title_id, titletype AS title_type, primarytitle AS primary_title,
       originaltitle AS original_title, isadult AS is_adult, startyear AS start_year,
       runtimeminutes AS runtime, genres
FROM title_basics
WHERE titletype = 'movie' AND isadult = 0
