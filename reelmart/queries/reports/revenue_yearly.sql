-- uses: dated_movies
SELECT year, sum(revenue)::DOUBLE AS total_revenue FROM dated_movies GROUP BY year
