SELECT id AS movie_id, title, revenue::DOUBLE AS revenue,
       rank() OVER (ORDER BY m.revenue DESC NULLS LAST) AS revenue_rank
FROM wh_movies m
