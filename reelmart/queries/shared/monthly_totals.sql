-- uses: dated_movies
SELECT year, month, sum(revenue) AS total FROM dated_movies GROUP BY year, month
