-- uses: delivered_names
SELECT row_number() OVER (ORDER BY name) AS company_id, name AS company_name
FROM delivered_names WHERE kind = 'company' GROUP BY name
