-- uses: dated_movies
SELECT id AS movie_id, title, full_date, revenue::DOUBLE AS revenue, upcoming::DOUBLE AS next_movie_revenue,
       (revenue - upcoming)::DOUBLE AS revenue_difference
FROM (SELECT *, lead(revenue) OVER (ORDER BY full_date, id) AS upcoming FROM dated_movies)
