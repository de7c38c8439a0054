SELECT movie_id AS id, $number(ratings_summary.avg_rating) AS avg_rating,
       ratings_summary.total_ratings AS total_ratings, $number(ratings_summary.std_dev) AS std_dev,
       last_rated, exported_on,
       CASE WHEN last_rated BETWEEN 0 AND 2147483647 THEN DATE '1970-01-01' + (last_rated // 86400)::INTEGER END
           AS rating_day
FROM ratings
