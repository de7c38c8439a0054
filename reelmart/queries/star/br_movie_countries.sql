-- uses: delivered_entries, dim_production_countries
SELECT DISTINCT movie_id, iso_3166_1
FROM delivered_entries JOIN dim_production_countries ON iso_3166_1 = code WHERE kind = 'country'
