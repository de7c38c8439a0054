-- uses: stored_ratings, rating_documents
SELECT * FROM (
    SELECT * FROM stored_ratings
    UNION ALL
    SELECT id, avg_rating, total_ratings, std_dev, last_rated FROM rating_documents SEMI JOIN wh_movies USING (id)
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_rated DESC, total_ratings DESC, avg_rating DESC, std_dev DESC) = 1
