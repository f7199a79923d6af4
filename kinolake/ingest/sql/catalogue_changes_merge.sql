WITH stored AS (
    SELECT 'title_akas' AS table_name, titleid AS record_id, ordering, to_json(t) AS earlier
    FROM title_akas t
    UNION SELECT 'title_principals', tconst, ordering, to_json(t) FROM title_principals t
    UNION SELECT 'name_basics', nconst, NULL, to_json(t) FROM name_basics t
),
changes AS (
    SELECT 'title_akas' AS table_name, titleid AS record_id, ordering, change_id, deleted,
           to_json(t) AS later
    FROM aka_changes t
    UNION ALL
    SELECT 'title_principals', tconst, ordering, change_id, deleted, to_json(t)
    FROM credit_changes t
    UNION ALL
    SELECT 'name_basics', nconst, NULL, change_id, deleted, to_json(t) FROM name_changes t
),
compared AS (
    SELECT c.*, earlier,
           if(deleted OR earlier IS NULL, [], list_sort([
               name FOR name IN json_keys(earlier)
               IF (earlier ->> name) IS DISTINCT FROM (later ->> name)
           ])) AS changed_columns
    FROM changes c
    LEFT JOIN stored s ON s.table_name = c.table_name AND s.record_id = c.record_id
        AND s.ordering IS NOT DISTINCT FROM c.ordering
    QUALIFY row_number() OVER (
        PARTITION BY c.table_name, c.record_id, c.ordering ORDER BY change_id DESC
    ) = 1
)
SELECT table_name, record_id, ordering, change_id,
       CASE
           WHEN earlier IS NULL AND NOT deleted THEN 'inserted'
           WHEN earlier IS NOT NULL AND deleted THEN 'deleted'
           WHEN len(changed_columns) > 0 THEN 'updated'
           ELSE 'unchanged'
       END AS outcome,
       changed_columns
FROM compared
