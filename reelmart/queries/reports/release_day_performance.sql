-- uses: dated_movies
SELECT month, dayofweek(full_date)::INTEGER + 1 AS day_of_week, dayname(full_date) AS day_name,
       isodow(full_date) >= 6 AS is_weekend, count(*) AS num_movies,
       sum(revenue)::DOUBLE AS total_revenue, avg(revenue)::DOUBLE AS avg_revenue
FROM dated_movies GROUP BY ALL
