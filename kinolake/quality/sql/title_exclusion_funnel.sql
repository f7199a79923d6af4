WITH judged AS (
    SELECT tconst, numvotes, CASE
        WHEN titletype IS DISTINCT FROM 'movie' THEN 'not_movie'
        WHEN isadult IS DISTINCT FROM 0 THEN 'adult'
        WHEN startyear IS NULL THEN 'no_year'
        WHEN startyear <> 2021 THEN 'other_year'
        WHEN tconst NOT IN (SELECT titleid FROM title_akas) THEN 'no_aka'
        WHEN tconst NOT IN (SELECT titleid FROM title_akas WHERE region = 'US') THEN 'other_region'
        WHEN tconst NOT IN (SELECT titleid FROM title_akas WHERE region = 'US' AND language = 'en')
            THEN 'other_language'
        ELSE 'kept'
    END AS outcome
    FROM title_basics LEFT JOIN title_ratings USING (tconst)
)
SELECT outcome, count(tconst) AS title_count, coalesce(sum(numvotes), 0)::BIGINT AS total_votes
FROM unnest([
    'not_movie', 'adult', 'no_year', 'other_year', 'no_aka', 'other_region', 'other_language', 'kept'
]) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
