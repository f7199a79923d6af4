WITH acting AS (
    SELECT tconst, nconst, if(json_valid(characters), characters, NULL)::JSON AS listed
    FROM title_principals WHERE category IN ('actor', 'actress')
),
roles AS (
    SELECT tconst, nconst, unnest(listed ->> '$[*]') AS character_name
    FROM acting WHERE list_distinct(json_type(listed, '$[*]')) = ['VARCHAR']
),
movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
)
SELECT nconst AS imdb_name_id, character_name, count(DISTINCT tconst) AS movie_count,
       min(startyear) AS first_year, max(startyear) AS last_year
FROM roles JOIN movies USING (tconst)
WHERE character_name <> ''
GROUP BY ALL HAVING movie_count > 1
