-- uses: stored_genres, stored_ratings
SELECT genre_name, count(*) AS num_movies, sum(revenue)::DOUBLE AS total_revenue,
       round(avg(avg_rating), 2) AS avg_rating
FROM wh_movies JOIN stored_genres USING (id) LEFT JOIN stored_ratings USING (id) GROUP BY genre_name
