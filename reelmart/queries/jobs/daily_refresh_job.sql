-- uses: upsert_movies, upsert_ratings, merge_genre_links
SELECT genre_name, count(*) AS num_movies, count(*) FILTER (m.action = 'inserted') AS new_movies,
       sum(revenue) AS total_revenue, avg(avg_rating) AS avg_rating
FROM (SELECT DISTINCT movie_id AS id, genre_name FROM merge_genre_links WHERE genre_name IS NOT NULL)
JOIN upsert_movies m USING (id) LEFT JOIN upsert_ratings USING (id)
GROUP BY genre_name
