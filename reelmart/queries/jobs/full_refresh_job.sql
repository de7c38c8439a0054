-- uses: star_schema_job, stored_counts
SELECT table_name, coalesce(stored, 0) AS rows_dropped, key_count AS rows_loaded
FROM star_schema_job LEFT JOIN stored_counts USING (table_name)
