WITH unmatched AS (
    SELECT id, try_cast(release_date[:4] AS INT) AS year,
           translate(regexp_replace(title, '[^A-Za-z0-9[:^ascii:]]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
    FROM tmdb_raw ANTI JOIN title_basics ON tconst = imdb_id
    WHERE id IS NOT NULL AND regexp_matches(release_date, '^[0-9]{4}')
),
movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie' AND isadult = 0
),
movie_names AS (
    SELECT tconst, startyear,
           translate(regexp_replace(title, '[^A-Za-z0-9[:^ascii:]]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
    FROM (SELECT tconst, startyear, unnest([primarytitle, originaltitle]) AS title FROM movies)
)
SELECT id, tconst AS imdb_title_id, (a <> b)::INT AS edits, abs(startyear - year) AS year_gap
FROM unmatched JOIN movie_names ON startyear BETWEEN year - 1 AND year + 1
WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 1
  AND (a[1] = b[1] OR a[-1] = b[-1] OR length(a) = 1)
  AND list_bool_or([
      a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
      FOR i IN range(length(a) + 1)
  ])
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edits, year_gap, tconst) = 1
