-- uses: delivered_names, dim_genre
SELECT movie_id, genre_id FROM delivered_names JOIN dim_genre ON genre_name = name WHERE kind = 'genre'
