-- uses: delivered_names
SELECT row_number() OVER (ORDER BY name) AS genre_id, name AS genre_name
FROM delivered_names WHERE kind = 'genre' GROUP BY name
