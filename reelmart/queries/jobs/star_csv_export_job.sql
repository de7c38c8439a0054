-- uses: star_schema_job
WITH texts(table_name, text) AS (
    SELECT 'fact_movies', title FROM fact_movies
    UNION ALL SELECT 'dim_date', month_name || day_name FROM dim_date
    UNION ALL SELECT 'dim_genre', genre_name FROM dim_genre
    UNION ALL SELECT 'dim_production_company', company_name FROM dim_production_company
    UNION ALL SELECT 'dim_production_countries', concat(iso_3166_1, name) FROM dim_production_countries
    UNION ALL SELECT 'dim_spoken_language', concat(iso_639_1, name) FROM dim_spoken_language
    UNION ALL SELECT 'br_movie_countries', iso_3166_1 FROM br_movie_countries
    UNION ALL SELECT 'br_movie_languages', iso_639_1 FROM br_movie_languages
)
SELECT table_name,
       CASE split_part(table_name, '_', 1) WHEN 'dim' THEN 'dimensions' WHEN 'br' THEN 'bridges' ELSE 'tables' END
           AS folder,
       row_count, coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM star_schema_job LEFT JOIN texts USING (table_name)
WHERE table_name <> 'dim_ratings' GROUP BY table_name, row_count
