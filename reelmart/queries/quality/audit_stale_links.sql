-- uses: raw_names
WITH links(kind, movie_id, target_id, stored_name) AS (
    SELECT 'genre', movie_id, genre_id, genre_name FROM wh_movie_genres JOIN wh_genres USING (genre_id)
    UNION ALL
    SELECT 'company', movie_id, company_id, company_name
    FROM wh_movie_companies JOIN wh_companies USING (company_id)
)
SELECT * FROM links l
WHERE stored_name IS NOT NULL
  AND EXISTS (FROM raw_names n WHERE n.kind = l.kind AND n.movie_id = l.movie_id)
  AND NOT EXISTS (
      FROM raw_names n WHERE n.kind = l.kind AND n.movie_id = l.movie_id AND name = trim(stored_name, ' '))
