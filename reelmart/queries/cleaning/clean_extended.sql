-- uses: delivered_facts
SELECT DISTINCT *
FROM (
    SELECT $id(e.id) AS id, nullif(genres, '') AS genres,
           nullif(production_companies, '') AS production_companies,
           nullif(production_countries, '') AS production_countries,
           nullif(spoken_languages, '') AS spoken_languages
    FROM movie_extended e
)
WHERE id IN (SELECT id FROM delivered_facts)
  AND (genres IS NOT NULL OR production_companies IS NOT NULL
       OR regexp_replace(production_countries, '[\s\v]', '', 'g') <> '[]'
       OR regexp_replace(spoken_languages, '[\s\v]', '', 'g') <> '[]')
