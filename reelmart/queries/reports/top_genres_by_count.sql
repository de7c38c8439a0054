-- uses: stored_genres
SELECT row_number() OVER (ORDER BY count(*) DESC, genre_name)::INTEGER AS place, genre_name,
       count(*) AS num_movies
FROM wh_movies JOIN stored_genres USING (id) GROUP BY genre_name QUALIFY place <= 10
