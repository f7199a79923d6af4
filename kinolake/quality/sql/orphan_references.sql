WITH missing AS (
    SELECT 'title_akas.titleid' AS source_column, s.titleid AS missing_id
    FROM title_akas s ANTI JOIN title_basics m ON m.tconst = s.titleid
    UNION ALL
    SELECT 'title_ratings.tconst' AS source_column, s.tconst AS missing_id
    FROM title_ratings s ANTI JOIN title_basics m ON m.tconst = s.tconst
    UNION ALL
    SELECT 'title_principals.tconst' AS source_column, s.tconst AS missing_id
    FROM title_principals s ANTI JOIN title_basics m ON m.tconst = s.tconst
    UNION ALL
    SELECT 'tmdb_raw.imdb_id' AS source_column, s.imdb_id AS missing_id
    FROM tmdb_raw s ANTI JOIN title_basics m ON m.tconst = s.imdb_id
    UNION ALL
    SELECT 'title_principals.nconst' AS source_column, s.nconst AS missing_id
    FROM title_principals s ANTI JOIN name_basics m ON m.nconst = s.nconst
)
SELECT source_column, missing_id, count(*) AS row_count
FROM missing WHERE missing_id IS NOT NULL GROUP BY ALL
