-- uses: dim_production_countries, dim_spoken_language
SELECT 'country' AS dimension, iso_3166_1 AS code, max(name) AS name, count(name) AS num_names
FROM dim_production_countries GROUP BY iso_3166_1
UNION ALL
SELECT 'language', iso_639_1, max(name), count(name) FROM dim_spoken_language GROUP BY iso_639_1
