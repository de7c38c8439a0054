-- uses: br_movie_countries, dim_production_countries
SELECT row_number() OVER (ORDER BY count(DISTINCT movie_id) DESC, iso_3166_1)::INTEGER AS place,
       iso_3166_1, max(name) AS name, count(DISTINCT movie_id) AS num_movies
FROM br_movie_countries JOIN dim_production_countries USING (iso_3166_1)
GROUP BY iso_3166_1 QUALIFY place <= 5
