WITH counted AS (
    SELECT * FROM rating_updates WHERE averagerating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst, observed_at ORDER BY update_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER by_time AS n, lag(averagerating) OVER by_time AS previous,
           count(*) OVER (PARTITION BY tconst) AS total
    FROM counted
    WINDOW by_time AS (PARTITION BY tconst ORDER BY observed_at)
)
SELECT tconst, observed_at AS valid_from, lead(observed_at) OVER by_time AS valid_to, averagerating,
       numvotes AS opening_votes, lead(n, 1, total + 1) OVER by_time - n AS readings
FROM numbered
WHERE averagerating IS DISTINCT FROM previous
WINDOW by_time AS (PARTITION BY tconst ORDER BY observed_at)
