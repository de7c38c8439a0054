-- uses: dated_movies
SELECT year, month, monthname(full_date) AS month_name, sum(revenue)::DOUBLE AS total_revenue
FROM dated_movies GROUP BY ALL
