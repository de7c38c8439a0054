-- uses: dated_movies, stored_ratings, stored_genres, stored_companies
WITH counts(table_name, metric, failed_rows, total_rows) AS (
    SELECT 'wh_movies',
           unnest(['missing_title', 'shared_title', 'undated', 'missing_money', 'unrated', 'no_genre',
                   'no_company']),
           unnest([
               count(*) FILTER (title IS NULL),
               count(*) FILTER (title IN (SELECT title FROM wh_movies GROUP BY title HAVING count(*) > 1)),
               count(*) FILTER (id NOT IN (SELECT id FROM dated_movies)),
               count(*) FILTER (coalesce(budget, 0) = 0 OR coalesce(revenue, 0) = 0),
               count(*) FILTER (id NOT IN (SELECT id FROM wh_ratings)),
               count(*) FILTER (id NOT IN (SELECT id FROM stored_genres WHERE lower(genre_name) <> 'nan')),
               count(*) FILTER (id NOT IN (SELECT id FROM stored_companies))]),
           count(*)
    FROM wh_movies
    UNION ALL
    SELECT 'wh_ratings', unnest(['orphan', 'missing_rating']),
           unnest([count(*) FILTER (id NOT IN (SELECT id FROM wh_movies)), count(*) - count(avg_rating)]),
           count(*)
    FROM stored_ratings
    UNION ALL
    SELECT 'wh_movie_genres', 'orphan',
           count(*) FILTER (movie_id NOT IN (SELECT id FROM wh_movies)
                            OR genre_id NOT IN (SELECT genre_id FROM wh_genres)),
           count(*)
    FROM wh_movie_genres
    UNION ALL
    SELECT 'wh_movie_companies', 'orphan',
           count(*) FILTER (movie_id NOT IN (SELECT id FROM wh_movies)
                            OR company_id NOT IN (SELECT company_id FROM wh_companies)),
           count(*)
    FROM wh_movie_companies
    UNION ALL
    SELECT 'wh_companies', 'unused',
           count(*) FILTER (company_id NOT IN (SELECT company_id FROM wh_movie_companies)), count(*)
    FROM wh_companies
)
SELECT *, 100 * failed_rows / nullif(total_rows, 0) AS failed_pct FROM counts
