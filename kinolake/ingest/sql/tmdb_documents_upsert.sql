WITH json_files AS (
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
)
SELECT id, imdb_id, revenue, budget, overview, popularity, release_date, status, vote_average,
       vote_count, NULL::TIMESTAMPTZ AS fetched_at
FROM tmdb_raw ANTI JOIN newest_files USING (id)
UNION ALL
SELECT * EXCLUDE (versions) FROM newest_files
