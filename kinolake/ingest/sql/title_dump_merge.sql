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
compared AS (
    SELECT tconst, [name FOR name IN [
        if(s.endyear IS DISTINCT FROM w.endyear, 'endyear', NULL),
        if(s.genres IS DISTINCT FROM w.genres, 'genres', NULL),
        if(s.isadult IS DISTINCT FROM w.isadult, 'isadult', NULL),
        if(s.originaltitle IS DISTINCT FROM w.originaltitle, 'originaltitle', NULL),
        if(s.primarytitle IS DISTINCT FROM w.primarytitle, 'primarytitle', NULL),
        if(s.runtimeminutes IS DISTINCT FROM w.runtimeminutes, 'runtimeminutes', NULL),
        if(s.startyear IS DISTINCT FROM w.startyear, 'startyear', NULL),
        if(s.titletype IS DISTINCT FROM w.titletype, 'titletype', NULL)
    ] IF name IS NOT NULL] AS changed_columns
    FROM title_basics s JOIN winning_lines w USING (tconst)
)
SELECT tconst, 'update' AS change_kind, changed_columns FROM compared WHERE len(changed_columns) > 0
UNION ALL
SELECT tconst, 'insert', [] FROM winning_lines ANTI JOIN title_basics USING (tconst)
UNION ALL
SELECT tconst, 'delete', [] FROM title_basics ANTI JOIN split_lines ON first_field = tconst
