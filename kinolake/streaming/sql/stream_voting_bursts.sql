WITH pauses AS (
    SELECT *, epoch_us(observed_at)
              - epoch_us(lag(observed_at) OVER (PARTITION BY tconst ORDER BY observed_at)) AS pause
    FROM (SELECT DISTINCT * FROM rating_updates)
),
runs AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (
                  PARTITION BY tconst ORDER BY observed_at
              ) AS run_no
    FROM pauses
)
SELECT tconst, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS update_count, max(numvotes)::BIGINT - min(numvotes) AS vote_swing,
       min(averagerating) AS lowest_rating, max(averagerating) AS highest_rating
FROM runs
GROUP BY tconst, run_no HAVING count(*) >= 5
