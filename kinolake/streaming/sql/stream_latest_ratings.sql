SELECT tconst, update_id, averagerating, numvotes, observed_at,
       min(averagerating) OVER (PARTITION BY tconst) AS lowest_rating,
       max(averagerating) OVER (PARTITION BY tconst) AS highest_rating
FROM rating_updates
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
