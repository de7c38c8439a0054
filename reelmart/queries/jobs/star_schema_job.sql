-- uses: dim_date, dim_genre, dim_production_company, dim_production_countries, dim_spoken_language
-- uses: fact_movies, dim_ratings, br_movie_genres, br_movie_companies, br_movie_countries, br_movie_languages
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(DISTINCT date_id) AS key_count FROM dim_date
UNION ALL SELECT 'dim_genre', count(*), count(DISTINCT genre_id) FROM dim_genre
UNION ALL SELECT 'dim_production_company', count(*), count(DISTINCT company_id) FROM dim_production_company
UNION ALL SELECT 'dim_production_countries', count(*), count(DISTINCT iso_3166_1) FROM dim_production_countries
UNION ALL SELECT 'dim_spoken_language', count(*), count(DISTINCT iso_639_1) FROM dim_spoken_language
UNION ALL SELECT 'fact_movies', count(*), count(DISTINCT id) FROM fact_movies
UNION ALL SELECT 'dim_ratings', count(*), count(DISTINCT id) FROM dim_ratings
UNION ALL SELECT 'br_movie_genres', count(*), count(DISTINCT link) FROM br_movie_genres link
UNION ALL SELECT 'br_movie_companies', count(*), count(DISTINCT link) FROM br_movie_companies link
UNION ALL SELECT 'br_movie_countries', count(*), count(DISTINCT link) FROM br_movie_countries link
UNION ALL SELECT 'br_movie_languages', count(*), count(DISTINCT link) FROM br_movie_languages link
