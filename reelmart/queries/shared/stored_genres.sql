SELECT DISTINCT movie_id AS id, genre_name FROM wh_movie_genres JOIN wh_genres USING (genre_id)
WHERE genre_name IS NOT NULL
