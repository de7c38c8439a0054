-- uses: parsed_movies
WITH orphans(child, key_value) AS (
    SELECT 'wh_ratings.id', id FROM wh_ratings ANTI JOIN wh_movies USING (id)
    UNION ALL
    SELECT 'wh_movie_genres.movie_id', movie_id FROM wh_movie_genres ANTI JOIN wh_movies ON id = movie_id
    UNION ALL
    SELECT 'wh_movie_companies.movie_id', movie_id FROM wh_movie_companies ANTI JOIN wh_movies ON id = movie_id
    UNION ALL
    SELECT 'wh_movie_genres.genre_id', genre_id FROM wh_movie_genres ANTI JOIN wh_genres USING (genre_id)
    UNION ALL
    SELECT 'wh_movie_companies.company_id', company_id
    FROM wh_movie_companies ANTI JOIN wh_companies USING (company_id)
    UNION ALL
    SELECT 'movie_extended.id', id
    FROM (SELECT $id(e.id) AS id FROM movie_extended e) ANTI JOIN parsed_movies USING (id)
    UNION ALL
    SELECT 'ratings.movie_id', movie_id FROM ratings ANTI JOIN parsed_movies ON id = movie_id
)
SELECT child, key_value, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
