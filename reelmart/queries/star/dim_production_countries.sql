-- uses: delivered_entries
SELECT DISTINCT code AS iso_3166_1, name FROM delivered_entries WHERE kind = 'country' AND name IS NOT NULL
