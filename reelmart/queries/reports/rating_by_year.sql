-- uses: dated_movies, stored_ratings
SELECT year, avg(avg_rating) AS avg_rating FROM dated_movies JOIN stored_ratings USING (id) GROUP BY year
