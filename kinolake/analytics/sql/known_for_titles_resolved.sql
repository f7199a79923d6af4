WITH items AS (
    SELECT nconst, unnest(string_split(knownfortitles, ',')) AS item,
           generate_subscripts(string_split(knownfortitles, ','), 1) AS place
    FROM name_basics
),
entries AS (
    SELECT nconst, item, min(place)::INT AS list_place FROM items WHERE item <> '' GROUP BY ALL
)
SELECT nconst AS imdb_name_id, item AS imdb_title_id, list_place, tconst IS NOT NULL AS listed,
       primarytitle AS primary_title, titletype AS title_type,
       EXISTS (FROM title_principals p WHERE p.tconst = item AND p.nconst = e.nconst) AS credited
FROM entries e LEFT JOIN title_basics ON tconst = item
