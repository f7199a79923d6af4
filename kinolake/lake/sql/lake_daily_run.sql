WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
),
split_lines AS (
    SELECT line_no, split_part(line_text, chr(9), 1) AS first_field,
           [nullif(nullif(x, ''), '\N') FOR x IN string_split(line_text, chr(9))] AS f
    FROM title_dump_lines
    WHERE first_field <> 'tconst'
),
judged_lines AS (
    SELECT *, CASE
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN NOT regexp_full_match(first_field, 'tt[0-9]+') THEN 'bad_id'
        WHEN len([x FOR x IN f[5:8] IF NOT regexp_full_match(x, '[0-9]{1,9}')]) > 0
            THEN 'bad_number'
    END AS reject_reason
    FROM split_lines
),
typed_lines AS (
    SELECT line_no, reject_reason,
           if(reject_reason IS NULL, f[1], NULL) AS tconst,
           if(reject_reason IS NULL, f[2], NULL) AS titletype,
           if(reject_reason IS NULL, f[3], NULL) AS primarytitle,
           if(reject_reason IS NULL, f[4], NULL) AS originaltitle,
           if(reject_reason IS NULL, f[5], NULL)::INT AS isadult,
           if(reject_reason IS NULL, f[6], NULL)::INT AS startyear,
           if(reject_reason IS NULL, f[7], NULL)::INT AS endyear,
           if(reject_reason IS NULL, f[8], NULL)::INT AS runtimeminutes,
           if(reject_reason IS NULL, f[9], NULL) AS genres
    FROM judged_lines
),
winning_lines AS (
    SELECT * EXCLUDE (line_no, reject_reason) FROM typed_lines
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
),
new_basics AS (
    SELECT * FROM winning_lines
    UNION ALL
    SELECT * FROM title_basics ANTI JOIN winning_lines USING (tconst)
    WHERE tconst IN (SELECT first_field FROM split_lines)
),
new_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM new_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
),
award_fields AS (
    SELECT id, imdb_id, revenue, budget, overview, popularity, release_date, status, vote_average,
           vote_count
    FROM tmdb_raw
),
json_files AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM tmdb_files
),
parsed_files AS (
    SELECT file_name, fetched_at, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
           if(json_type(doc, 'id') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'id' AS BIGINT), NULL) AS id,
           doc ->> 'imdb_id' AS imdb_id,
           if(json_type(doc, 'revenue') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'revenue' AS BIGINT), NULL) AS revenue,
           if(json_type(doc, 'budget') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'budget' AS BIGINT), NULL) AS budget,
           doc ->> 'overview' AS overview,
           if(json_type(doc, 'popularity') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'popularity' AS DOUBLE), NULL) AS popularity,
           doc ->> 'release_date' AS release_date,
           doc ->> 'status' AS status,
           if(json_type(doc, 'vote_average') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'vote_average' AS DOUBLE), NULL) AS vote_average,
           if(json_type(doc, 'vote_count') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'vote_count' AS BIGINT), NULL) AS vote_count
    FROM json_files
),
newest_files AS (
    SELECT * EXCLUDE (file_name, fetched_at, readable), fetched_at,
           count(*) OVER (PARTITION BY id) AS versions
    FROM parsed_files
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, file_name DESC) = 1
),
new_documents AS (
    SELECT id, imdb_id, revenue, budget, overview, popularity, release_date, status, vote_average,
           vote_count, NULL::TIMESTAMPTZ AS fetched_at
    FROM tmdb_raw ANTI JOIN newest_files USING (id)
    UNION ALL
    SELECT * EXCLUDE (versions) FROM newest_files
),
new_fields AS (
    SELECT * EXCLUDE (fetched_at) FROM new_documents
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
new_details AS (
    SELECT tconst AS imdb_title_id, a.title, originaltitle AS original_title,
           primarytitle AS primary_title, isoriginaltitle AS is_original_title, ordering, b.genres,
           language, region, overview, startyear AS start_year, runtimeminutes AS runtime,
           release_date
    FROM new_basics b
    JOIN title_akas a ON titleid = tconst
    LEFT JOIN new_documents ON imdb_id = tconst
    WHERE titletype = 'movie' AND isadult = 0 AND startyear = 2021 AND region = 'US'
),
award_ratings AS (
    SELECT imdb_title_id, t.title, region, language, start_year, numvotes AS imdb_total_votes,
           averagerating AS imdb_avg_rating, vote_count AS tmdb_total_votes,
           vote_average AS tmdb_avg_rating
    FROM award_titles t
    LEFT JOIN title_ratings ON tconst = imdb_title_id
    LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
newest_readings AS (
    SELECT * FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
),
new_votes AS (
    SELECT * FROM title_ratings ANTI JOIN newest_readings USING (tconst)
    UNION ALL
    SELECT tconst, averagerating, numvotes FROM newest_readings
),
new_ratings AS (
    SELECT imdb_title_id, t.title, region, language, start_year, numvotes AS imdb_total_votes,
           averagerating AS imdb_avg_rating, vote_count AS tmdb_total_votes,
           vote_average AS tmdb_avg_rating
    FROM new_titles t
    LEFT JOIN new_votes ON tconst = imdb_title_id
    LEFT JOIN new_documents ON imdb_id = imdb_title_id
),
award_finances AS (
    SELECT imdb_title_id, t.title, language, region, start_year, revenue, budget
    FROM award_titles t LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
new_finances AS (
    SELECT imdb_title_id, t.title, language, region, start_year, revenue, budget
    FROM new_titles t LEFT JOIN new_documents ON imdb_id = imdb_title_id
),
award_credits AS (
    SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
    FROM title_principals
    WHERE tconst IN (SELECT imdb_title_id FROM award_titles)
),
new_credits AS (
    SELECT tconst AS imdb_title_id, ordering, nconst AS imdb_name_id, category, job, characters
    FROM title_principals
    WHERE tconst IN (SELECT imdb_title_id FROM new_titles)
),
award_people AS (
    SELECT nconst AS imdb_name_id, primaryname AS primary_name, birthyear AS birth_year,
           deathyear AS death_year, primaryprofession AS primary_profession,
           knownfortitles AS known_for_titles
    FROM name_basics
    WHERE nconst IN (SELECT nconst FROM title_principals JOIN award_titles ON imdb_title_id = tconst)
),
new_people AS (
    SELECT nconst AS imdb_name_id, primaryname AS primary_name, birthyear AS birth_year,
           deathyear AS death_year, primaryprofession AS primary_profession,
           knownfortitles AS known_for_titles
    FROM name_basics
    WHERE nconst IN (SELECT nconst FROM title_principals JOIN new_titles ON imdb_title_id = tconst)
),
all_rows AS (
    SELECT 'movies_titles' AS table_name, false AS is_new, to_json(t) AS content FROM award_titles t
    UNION ALL SELECT 'movies_titles', true, to_json(t) FROM new_titles t
    UNION ALL SELECT 'tmdb_movies', false, to_json(t) FROM award_fields t
    UNION ALL SELECT 'tmdb_movies', true, to_json(t) FROM new_fields t
    UNION ALL SELECT 'movies_titles_details', false, to_json(t) FROM award_details t
    UNION ALL SELECT 'movies_titles_details', true, to_json(t) FROM new_details t
    UNION ALL SELECT 'movies_ratings', false, to_json(t) FROM award_ratings t
    UNION ALL SELECT 'movies_ratings', true, to_json(t) FROM new_ratings t
    UNION ALL SELECT 'movies_finances', false, to_json(t) FROM award_finances t
    UNION ALL SELECT 'movies_finances', true, to_json(t) FROM new_finances t
    UNION ALL SELECT 'movies_principal_crew', false, to_json(t) FROM award_credits t
    UNION ALL SELECT 'movies_principal_crew', true, to_json(t) FROM new_credits t
    UNION ALL SELECT 'movies_crew_names', false, to_json(t) FROM award_people t
    UNION ALL SELECT 'movies_crew_names', true, to_json(t) FROM new_people t
),
copies AS (
    SELECT table_name, count_if(NOT is_new) AS earlier, count_if(is_new) AS later
    FROM all_rows GROUP BY table_name, content
)
SELECT table_name, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       sum(greatest(later - earlier, 0))::BIGINT AS rows_added,
       sum(greatest(earlier - later, 0))::BIGINT AS rows_removed
FROM copies GROUP BY table_name
