WITH split_lines AS (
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
newest_readings AS (
    SELECT * FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
),
new_votes AS (
    SELECT * FROM title_ratings ANTI JOIN newest_readings USING (tconst)
    UNION ALL
    SELECT tconst, averagerating, numvotes FROM newest_readings
),
new_akas AS (
    SELECT * FROM title_akas ANTI JOIN aka_changes USING (titleid, ordering)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, received_at, deleted) FROM aka_changes
    QUALIFY row_number() OVER (PARTITION BY titleid, ordering ORDER BY change_id DESC) = 1
        AND NOT deleted
),
new_credits AS (
    SELECT * FROM title_principals ANTI JOIN credit_changes USING (tconst, ordering)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, received_at, deleted) FROM credit_changes
    QUALIFY row_number() OVER (PARTITION BY tconst, ordering ORDER BY change_id DESC) = 1
        AND NOT deleted
),
new_people AS (
    SELECT * FROM name_basics ANTI JOIN name_changes USING (nconst)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, received_at, deleted) FROM name_changes
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY change_id DESC) = 1
        AND NOT deleted
),
basics AS (
    SELECT false AS is_new, * FROM title_basics
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_basics
),
votes AS (
    SELECT false AS is_new, * FROM title_ratings
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_votes
),
documents AS (
    SELECT false AS is_new, * FROM tmdb_raw
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_documents
),
akas AS (
    SELECT false AS is_new, * FROM title_akas
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_akas
),
credits AS (
    SELECT false AS is_new, * FROM title_principals
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_credits
),
people AS (
    SELECT false AS is_new, * FROM name_basics
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_people
),
billed AS (
    SELECT is_new, tconst, nconst, primaryname AS name, category = 'director' AS directs,
           min(ordering) AS billing
    FROM credits JOIN people USING (is_new, nconst)
    WHERE category IN ('director', 'actor', 'actress') AND primaryname IS NOT NULL
    GROUP BY ALL
),
makers AS (
    SELECT is_new, tconst, list(name ORDER BY billing) FILTER (directs) AS directors,
           list(name ORDER BY billing) FILTER (NOT directs) AS performers
    FROM billed GROUP BY ALL
),
places AS (
    SELECT is_new, titleid AS tconst, list_sort(list_distinct(list(region))) AS codes
    FROM akas GROUP BY ALL
),
money AS (
    SELECT is_new, imdb_id AS tconst, max(revenue) FILTER (revenue > 0) AS revenue,
           max(budget) FILTER (budget > 0) AS budget
    FROM documents GROUP BY ALL
),
records AS (
    SELECT is_new, tconst AS imdb_title_id, primarytitle AS primary_title, startyear AS start_year,
           numvotes AS imdb_total_votes, averagerating AS imdb_avg_rating, revenue, budget,
           coalesce(codes, []) AS regions, coalesce(directors, []) AS director_names,
           coalesce(performers, []) AS cast_names
    FROM basics
    LEFT JOIN votes USING (is_new, tconst)
    LEFT JOIN money USING (is_new, tconst)
    LEFT JOIN places USING (is_new, tconst)
    LEFT JOIN makers USING (is_new, tconst)
    WHERE titletype = 'movie' AND isadult = 0
),
earlier AS (SELECT * EXCLUDE (is_new) FROM records WHERE NOT is_new),
later AS (SELECT * EXCLUDE (is_new) FROM records WHERE is_new)
SELECT if(imdb_title_id IN (SELECT imdb_title_id FROM earlier), 'update', 'insert') AS change_kind, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL BY NAME
SELECT imdb_title_id, 'delete' AS change_kind FROM earlier ANTI JOIN later USING (imdb_title_id)
