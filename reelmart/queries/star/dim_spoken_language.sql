-- uses: delivered_entries
SELECT DISTINCT code AS iso_639_1,
       CASE WHEN e.name NOT IN ('', '?????') THEN e.name
            WHEN code = 'sh' THEN 'Serbo-Croatian'
            WHEN code = 'kn' THEN 'Kannada'
            ELSE english_name END AS name
FROM delivered_entries e LEFT JOIN language_codes r ON r.iso_639_1 = code
WHERE kind = 'language'
