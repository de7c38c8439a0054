-- uses: clean_movies, clean_extended, clean_ratings
WITH per_id(table_name, id_rows, variants) AS (
    SELECT 'movies', count(*), count(DISTINCT m) FROM clean_movies m GROUP BY id
    UNION ALL SELECT 'extended', count(*), count(DISTINCT e) FROM clean_extended e GROUP BY id
    UNION ALL SELECT 'ratings', count(*), count(DISTINCT r) FROM clean_ratings r GROUP BY id
)
SELECT table_name, coalesce(sum(id_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(id_rows - variants), 0)::BIGINT AS duplicate_rows, count(id_rows) AS distinct_ids,
       count(*) FILTER (id_rows > 1) AS repeated_ids, coalesce(max(id_rows), 0) AS max_rows_per_id
FROM (VALUES ('movies'), ('extended'), ('ratings')) names(table_name) LEFT JOIN per_id USING (table_name)
GROUP BY table_name
