-- uses: raw_entries, delivered_facts
SELECT * FROM raw_entries WHERE code IS NOT NULL AND movie_id IN (SELECT id FROM delivered_facts)
