-- uses: raw_entries
WITH keys(source, key) AS (
    SELECT 'movies_main', $id(id)::VARCHAR FROM movies_main
    UNION ALL SELECT 'movie_extended', $id(id)::VARCHAR FROM movie_extended
    UNION ALL SELECT 'ratings', movie_id::VARCHAR FROM ratings
    UNION ALL
    SELECT if(kind = 'country', 'countries', 'languages'), code
    FROM (SELECT DISTINCT kind, code, name FROM raw_entries)
)
SELECT source, if(key IS NULL, 'missing', 'duplicate') AS problem, coalesce(key, '') AS key_value,
       count(*) AS row_count
FROM keys GROUP BY source, key HAVING key IS NULL OR count(*) > 1
