-- uses: stored_genres
SELECT genre_name, id AS movie_id, title, revenue::DOUBLE AS revenue,
       row_number() OVER (PARTITION BY genre_name ORDER BY m.revenue DESC NULLS LAST, id) AS genre_rank
FROM wh_movies m JOIN stored_genres USING (id)
