SELECT tconst::VARCHAR AS record_id, 'adult_flag_not_0_or_1' AS rule,
       isadult::VARCHAR AS value
FROM title_basics WHERE isadult NOT IN (0, 1)
UNION ALL
SELECT tconst::VARCHAR AS record_id, 'ends_before_start' AS rule,
       endyear::VARCHAR AS value
FROM title_basics WHERE endyear < startyear
UNION ALL
SELECT tconst::VARCHAR AS record_id, 'movie_runtime_out_of_range' AS rule,
       runtimeminutes::VARCHAR AS value
FROM title_basics WHERE titletype = 'movie' AND runtimeminutes NOT BETWEEN 1 AND 1440
UNION ALL
SELECT tconst::VARCHAR AS record_id, 'rating_out_of_range' AS rule,
       averagerating::VARCHAR AS value
FROM title_ratings WHERE averagerating NOT BETWEEN 1 AND 10
UNION ALL
SELECT tconst::VARCHAR AS record_id, 'rating_without_votes' AS rule,
       averagerating::VARCHAR AS value
FROM title_ratings WHERE averagerating IS NOT NULL AND numvotes < 1
UNION ALL
SELECT nconst::VARCHAR AS record_id, 'death_before_birth' AS rule,
       deathyear::VARCHAR AS value
FROM name_basics WHERE deathyear < birthyear
UNION ALL
SELECT id::VARCHAR AS record_id, 'malformed_title_id' AS rule,
       imdb_id::VARCHAR AS value
FROM tmdb_raw WHERE imdb_id <> '' AND NOT regexp_full_match(imdb_id, 'tt[0-9]+')
UNION ALL
SELECT id::VARCHAR AS record_id, 'invalid_release_date' AS rule,
       release_date::VARCHAR AS value
FROM tmdb_raw WHERE release_date <> ''
  AND try_cast(release_date AS DATE)::VARCHAR IS DISTINCT FROM release_date
UNION ALL
SELECT id::VARCHAR AS record_id, 'negative_revenue' AS rule,
       revenue::VARCHAR AS value
FROM tmdb_raw WHERE revenue < 0
UNION ALL
SELECT id::VARCHAR AS record_id, 'negative_budget' AS rule,
       budget::VARCHAR AS value
FROM tmdb_raw WHERE budget < 0
