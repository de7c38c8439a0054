-- uses: delivered_entries
SELECT DISTINCT movie_id, code AS iso_639_1 FROM delivered_entries WHERE kind = 'language'
