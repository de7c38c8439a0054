-- uses: dated_movies
SELECT year, id AS movie_id, title, revenue::DOUBLE AS revenue,
       row_number() OVER (PARTITION BY year ORDER BY m.revenue DESC NULLS LAST, id) AS year_rank
FROM dated_movies m
