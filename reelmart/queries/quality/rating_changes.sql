-- uses: rating_documents
SELECT id AS movie_id, last_rated, total_ratings, avg_rating, lag(last_rated) OVER history AS prev_rated,
       total_ratings - lag(total_ratings) OVER history AS new_votes,
       avg_rating - lag(avg_rating) OVER history AS rating_change
FROM (
    SELECT * FROM rating_documents WHERE id IS NOT NULL AND last_rated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_rated ORDER BY total_ratings DESC, avg_rating DESC) = 1
)
WINDOW history AS (PARTITION BY id ORDER BY last_rated)
