-- uses: typed_movies, rating_documents
WITH counts(table_name, total_rows, distinct_rows) AS (
    SELECT 'movies_main', count(*), count(DISTINCT (raw_id, title, release_date, budget, revenue))
    FROM typed_movies
    UNION ALL
    SELECT 'movie_extended', count(*), count(DISTINCT texts)
    FROM (SELECT coalesce(COLUMNS(*), '') FROM movie_extended) texts
    UNION ALL
    SELECT 'ratings', count(*), count(DISTINCT (id, avg_rating, total_ratings, std_dev, last_rated))
    FROM rating_documents
)
SELECT *, total_rows - distinct_rows AS duplicate_rows,
       100 * duplicate_rows / nullif(total_rows, 0) AS duplicate_pct
FROM counts
