-- uses: delivered_facts, br_movie_countries, br_movie_languages, dim_ratings
SELECT iso_3166_1, iso_639_1, count(*) AS num_movies, sum(revenue)::DOUBLE AS total_revenue,
       avg(avg_rating) AS avg_rating
FROM br_movie_countries JOIN br_movie_languages USING (movie_id)
JOIN delivered_facts f ON f.id = movie_id LEFT JOIN dim_ratings r ON r.id = movie_id
GROUP BY iso_3166_1, iso_639_1
