-- uses: dated_movies, stored_genres
WITH totals AS (
    SELECT genre_name, year, count(*) AS num_movies, sum(revenue) AS total
    FROM dated_movies JOIN stored_genres USING (id) GROUP BY ALL
)
SELECT genre_name, year, num_movies, total::DOUBLE AS total_revenue,
       (total - lag(total) OVER (PARTITION BY genre_name ORDER BY year))::DOUBLE AS revenue_change
FROM totals
