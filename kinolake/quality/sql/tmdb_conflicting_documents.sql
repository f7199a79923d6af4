SELECT imdb_id, count(*) AS row_count, count(DISTINCT id) AS document_count,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       min(budget) AS min_budget, max(budget) AS max_budget,
       count(DISTINCT [revenue, budget]) > 1 AS conflicting
FROM tmdb_raw WHERE imdb_id <> ''
GROUP BY imdb_id HAVING count(*) > 1
