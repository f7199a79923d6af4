WITH readings AS (
    SELECT * FROM rating_updates
    WHERE averagerating IS NOT NULL AND observed_at <= TIMESTAMPTZ '2022-05-16 07:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY tconst, observed_at ORDER BY update_id DESC) = 1
),
marked AS (
    SELECT *, averagerating IS DISTINCT FROM lag(averagerating) OVER by_time AS opens
    FROM readings
    WINDOW by_time AS (PARTITION BY tconst ORDER BY observed_at)
),
latest AS (
    SELECT tconst, averagerating, numvotes,
           max(observed_at) FILTER (opens) OVER (PARTITION BY tconst) AS valid_from
    FROM marked
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY tconst)
),
figures AS (
    SELECT * FROM latest
    UNION ALL BY NAME
    SELECT * FROM title_ratings ANTI JOIN latest USING (tconst)
),
movies AS (
    SELECT tconst, startyear = 2021 AND tconst IN (
               SELECT titleid FROM title_akas WHERE region = 'US' AND language = 'en'
           ) AS competes
    FROM title_basics
    WHERE titletype = 'movie' AND isadult = 0
)
SELECT tconst AS imdb_title_id, averagerating AS imdb_avg_rating, numvotes AS imdb_total_votes,
       valid_from, if(competes, row_number() OVER by_votes, NULL)::INT AS award_place
FROM movies LEFT JOIN figures USING (tconst)
WINDOW by_votes AS (PARTITION BY competes ORDER BY numvotes DESC NULLS LAST, tconst)
