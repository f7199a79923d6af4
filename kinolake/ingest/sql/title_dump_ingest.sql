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
)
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
