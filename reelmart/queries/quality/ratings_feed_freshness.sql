-- uses: rating_documents
SELECT exported_on, count(*) AS num_rows, count(DISTINCT id) AS num_movies,
       count(*) FILTER (exported_on - rating_day > 1) AS late_rows,
       count(*) FILTER (exported_on > first_export) AS resent_rows,
       max(exported_on - rating_day)::INTEGER AS max_delay_days
FROM (
    SELECT *, min(exported_on) OVER (PARTITION BY id, avg_rating, total_ratings, std_dev, last_rated)
                  AS first_export
    FROM rating_documents
)
GROUP BY exported_on
