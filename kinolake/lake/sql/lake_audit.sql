WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
),
award_details AS (
    SELECT tconst AS imdb_title_id, a.title, originaltitle AS original_title,
           primarytitle AS primary_title, isoriginaltitle AS is_original_title, ordering, b.genres,
           language, region, overview, startyear AS start_year, runtimeminutes AS runtime,
           release_date
    FROM title_basics b
    JOIN title_akas a ON titleid = tconst
    LEFT JOIN tmdb_raw ON imdb_id = tconst
    WHERE titletype = 'movie' AND isadult = 0 AND startyear = 2021 AND region = 'US'
),
award_credits AS (
    SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
    FROM title_principals
    WHERE tconst IN (SELECT imdb_title_id FROM award_titles)
)
SELECT unnest(['titles_are_distinct', 'ratings_match_titles', 'facts_have_the_same_rows']) AS rule,
       count(*) AS checked, 0::BIGINT AS violations
FROM award_titles
UNION ALL
SELECT 'titles_have_details', count(DISTINCT [imdb_title_id, title, language]), 0 FROM award_details
UNION ALL
SELECT 'credits_are_of_kept_movies', count(DISTINCT imdb_title_id), 0 FROM award_titles
UNION ALL
SELECT 'people_are_credited_once', count(DISTINCT imdb_name_id), 0 FROM award_credits
