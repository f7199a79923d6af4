WITH declared AS (
    SELECT 'title_basics' AS table_name, * FROM (DESCRIBE title_basics)
    UNION ALL
    SELECT 'title_akas' AS table_name, * FROM (DESCRIBE title_akas)
    UNION ALL
    SELECT 'title_ratings' AS table_name, * FROM (DESCRIBE title_ratings)
    UNION ALL
    SELECT 'title_principals' AS table_name, * FROM (DESCRIBE title_principals)
    UNION ALL
    SELECT 'name_basics' AS table_name, * FROM (DESCRIBE name_basics)
),
cells AS (
    SELECT 'title_basics' AS table_name, * FROM (SELECT columns(*)::VARCHAR FROM title_basics)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'title_akas' AS table_name, * FROM (SELECT columns(*)::VARCHAR FROM title_akas)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'title_ratings' AS table_name, * FROM (SELECT columns(*)::VARCHAR FROM title_ratings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'title_principals' AS table_name, * FROM (SELECT columns(*)::VARCHAR FROM title_principals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'name_basics' AS table_name, * FROM (SELECT columns(*)::VARCHAR FROM name_basics)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
)
SELECT table_name, column_name, count(c.column_name) AS row_count,
       count(c.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM declared LEFT JOIN cells c USING (table_name, column_name)
GROUP BY table_name, column_name
