SELECT 'fact_movies' AS table_name, count(*) AS stored FROM wh_movies
UNION ALL SELECT 'dim_ratings', count(*) FROM wh_ratings
UNION ALL SELECT 'dim_genre', count(*) FROM wh_genres
UNION ALL SELECT 'dim_production_company', count(*) FROM wh_companies
UNION ALL SELECT 'br_movie_genres', count(*) FROM wh_movie_genres
UNION ALL SELECT 'br_movie_companies', count(*) FROM wh_movie_companies
