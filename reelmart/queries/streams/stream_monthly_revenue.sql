-- uses: dated_movies
SELECT year, month, count(*) AS num_movies, sum(revenue)::DOUBLE AS total_revenue,
       first(id ORDER BY revenue DESC, id) FILTER (revenue IS NOT NULL) AS top_movie_id
FROM dated_movies GROUP BY year, month
