-- uses: clean_movies, clean_extended, clean_ratings
SELECT * FROM clean_movies LEFT JOIN clean_extended USING (id) LEFT JOIN clean_ratings USING (id)
