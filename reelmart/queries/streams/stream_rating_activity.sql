-- uses: rating_documents, stored_genres
SELECT rating_day, genre_name, count(DISTINCT (id, last_rated)) AS num_updates, count(DISTINCT id) AS num_movies
FROM rating_documents JOIN stored_genres USING (id) WHERE rating_day IS NOT NULL GROUP BY ALL
