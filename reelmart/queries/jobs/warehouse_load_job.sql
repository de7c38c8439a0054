-- uses: star_schema_job, upsert_movies, upsert_ratings, merged_genres, merge_genre_links
-- uses: merge_company_keys, merge_company_links, stored_ratings, stored_counts
WITH changes(table_name, inserted, updated) AS (
    SELECT 'fact_movies', count(*) FILTER (action = 'inserted'), count(*) FILTER (action = 'updated')
    FROM upsert_movies
    UNION ALL
    SELECT 'dim_ratings', count(*) FILTER (action = 'inserted'), count(*) FILTER (action = 'replaced')
    FROM (SELECT * FROM upsert_ratings EXCEPT SELECT *, 'replaced' FROM stored_ratings)
    UNION ALL SELECT 'dim_genre', count(*), 0 FROM merged_genres WHERE is_new
    UNION ALL SELECT 'br_movie_genres', count(*), 0 FROM merge_genre_links WHERE is_new
    UNION ALL SELECT 'dim_production_company', count(*), 0 FROM merge_company_keys WHERE is_new
    UNION ALL SELECT 'br_movie_companies', count(*), 0 FROM merge_company_links WHERE is_new
    UNION ALL
    SELECT 'dim_date', count(DISTINCT try_strptime(date_id::VARCHAR, '%Y%m%d')), 0
    FROM upsert_movies WHERE date_id BETWEEN 10000000 AND 99999999
    UNION ALL
    SELECT table_name, key_count, 0 FROM star_schema_job WHERE regexp_matches(table_name, 'countries|language')
)
SELECT table_name, coalesce(stored, 0) AS rows_before, inserted, updated, rows_before + inserted AS rows_after
FROM changes LEFT JOIN stored_counts USING (table_name)
