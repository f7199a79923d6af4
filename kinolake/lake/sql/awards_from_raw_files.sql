WITH award_titles AS (
    SELECT DISTINCT tconst AS imdb_title_id, title, isadult AS is_adult, language, region,
           startyear AS start_year
    FROM title_basics JOIN title_akas ON titleid = tconst
    WHERE titletype = 'movie' AND isadult = 0
      AND startyear = 2021 AND region = 'US' AND language = 'en'
),
award_ratings AS (
    SELECT imdb_title_id, t.title, region, language, start_year, numvotes AS imdb_total_votes,
           averagerating AS imdb_avg_rating, vote_count AS tmdb_total_votes,
           vote_average AS tmdb_avg_rating
    FROM award_titles t
    LEFT JOIN title_ratings ON tconst = imdb_title_id
    LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
by_votes AS (
    SELECT imdb_title_id,
           coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS title,
           imdb_total_votes, imdb_avg_rating, region, language, start_year
    FROM award_ratings
    GROUP BY ALL
),
award_finances AS (
    SELECT imdb_title_id, t.title, language, region, start_year, revenue, budget
    FROM award_titles t LEFT JOIN tmdb_raw ON imdb_id = imdb_title_id
),
by_revenue AS (
    SELECT imdb_title_id,
           coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS title,
           revenue, budget, region, language, start_year
    FROM award_finances
    WHERE revenue IS NOT NULL
    GROUP BY ALL
)
SELECT 'votes' AS report,
       (row_number() OVER (ORDER BY imdb_total_votes DESC NULLS LAST, imdb_title_id))::INT AS place,
       imdb_title_id, title, imdb_total_votes::BIGINT AS amount
FROM by_votes QUALIFY place <= 10
UNION ALL
SELECT 'revenue',
       (row_number() OVER (ORDER BY revenue DESC, imdb_title_id, budget NULLS LAST))::INT AS place,
       imdb_title_id, title, revenue
FROM by_revenue QUALIFY place <= 10
