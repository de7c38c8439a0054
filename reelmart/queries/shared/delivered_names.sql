-- uses: raw_names, delivered_facts
SELECT DISTINCT * FROM raw_names WHERE movie_id IN (SELECT id FROM delivered_facts)
