-- uses: stored_ratings
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, total_ratings DESC NULLS LAST, id)::INTEGER
           AS place,
       id AS movie_id, title, avg_rating, total_ratings
FROM wh_movies JOIN stored_ratings USING (id) QUALIFY place <= 10
