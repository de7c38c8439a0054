-- uses: clean_movies, clean_extended, clean_ratings
SELECT dataset, rows_in, rows_out, rows_in - rows_out AS rows_removed, num_movies
FROM (
    SELECT 'movies', (SELECT count(*) FROM movies_main), count(*), count(DISTINCT id) FROM clean_movies
    UNION ALL
    SELECT 'extended', (SELECT count(*) FROM movie_extended), count(*), count(DISTINCT id) FROM clean_extended
    UNION ALL
    SELECT 'ratings', (SELECT count(*) FROM ratings), count(*), count(DISTINCT id) FROM clean_ratings
) counts(dataset, rows_in, rows_out, num_movies)
