SELECT nconst AS imdb_name_id, primaryname AS primary_name, birthyear AS birth_year,
       deathyear AS death_year, primaryprofession AS primary_profession,
       knownfortitles AS known_for_titles
FROM name_basics
