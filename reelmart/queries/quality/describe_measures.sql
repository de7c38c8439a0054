-- uses: stored_ratings
WITH cells(measure, value) AS (
    SELECT unnest(['budget', 'revenue']), unnest([budget, revenue])::DOUBLE FROM wh_movies
    UNION ALL
    SELECT unnest(['avg_rating', 'total_ratings', 'std_dev']), unnest([avg_rating, total_ratings, std_dev])
    FROM stored_ratings
    UNION ALL
    SELECT unnest(['budget', 'revenue', 'avg_rating', 'total_ratings', 'std_dev']), NULL
)
SELECT measure, count(value) AS num_values, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY measure
