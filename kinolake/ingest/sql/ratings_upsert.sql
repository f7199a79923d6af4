WITH newest_readings AS (
    SELECT * FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
)
SELECT tconst, u.averagerating, u.numvotes, observed_at, CASE
    WHEN s.tconst IS NULL THEN 'inserted'
    WHEN s.averagerating IS DISTINCT FROM u.averagerating OR s.numvotes IS DISTINCT FROM u.numvotes
        THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM newest_readings u LEFT JOIN title_ratings s USING (tconst)
UNION ALL
SELECT *, NULL, 'unchanged' FROM title_ratings ANTI JOIN newest_readings USING (tconst)
