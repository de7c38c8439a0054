-- Each name in each raw name list.
WITH pieces AS (
    SELECT 'genre' AS kind, id, unnest(string_split(genres, ',')) AS piece FROM movie_extended
    UNION ALL
    SELECT 'company', id, unnest(string_split(production_companies, ',')) FROM movie_extended
)
SELECT kind, $id(id) AS movie_id, trim(piece, ' ') AS name FROM pieces WHERE trim(piece, ' ') <> ''
