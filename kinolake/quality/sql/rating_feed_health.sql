WITH delayed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(observed_at)) / 3600000000 AS delay_hours
    FROM rating_updates
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
       count(DISTINCT update_id) AS updates, count(*) - count(DISTINCT update_id) AS redeliveries,
       count(DISTINCT update_id) FILTER (delay_hours > 24) AS late,
       count(DISTINCT update_id) FILTER (averagerating IS NULL OR numvotes IS NULL) AS incomplete,
       count(DISTINCT update_id) FILTER (tconst NOT IN (SELECT tconst FROM title_basics))
           AS of_unknown_titles,
       max(delay_hours) AS longest_delay_hours
FROM delayed GROUP BY ALL
