-- uses: rating_documents
WITH cells(table_name, column_name, value) AS (
    SELECT 'movies_main', unnest(['id', 'title', 'release_date', 'budget', 'revenue']),
           unnest([id, title, release_date, budget, revenue])
    FROM movies_main
    UNION ALL
    SELECT 'movie_extended',
           unnest(['id', 'genres', 'production_companies', 'production_countries', 'spoken_languages']),
           unnest([id, genres, production_companies, production_countries, spoken_languages])
    FROM movie_extended
    UNION ALL
    SELECT 'ratings', unnest(['movie_id', 'avg_rating', 'total_ratings', 'std_dev', 'last_rated']),
           unnest([id, avg_rating, total_ratings, std_dev, last_rated])::VARCHAR
    FROM rating_documents
), checked AS (
    SELECT *, coalesce(value, '') = '' AS is_missing,
           CASE WHEN column_name = 'id' THEN $id(value) IS NULL
                WHEN column_name = 'release_date' THEN $date(value) IS NULL
                WHEN column_name IN ('budget', 'revenue') THEN $money(value) IS NULL
                WHEN column_name IN ('production_countries', 'spoken_languages') THEN NOT $is_pair_list(value)
           END AS is_unreadable
    FROM cells
), columns(table_name, column_name) AS (
    SELECT 'movies_main', unnest(['id', 'title', 'release_date', 'budget', 'revenue'])
    UNION ALL
    SELECT 'movie_extended',
           unnest(['id', 'genres', 'production_companies', 'production_countries', 'spoken_languages'])
    UNION ALL
    SELECT 'ratings', unnest(['movie_id', 'avg_rating', 'total_ratings', 'std_dev', 'last_rated'])
)
SELECT table_name, column_name, count(is_missing) AS total_rows, count(*) FILTER (is_missing) AS null_rows,
       count(*) FILTER (is_unreadable AND NOT is_missing) AS unreadable_rows,
       100 * null_rows / nullif(total_rows, 0) AS null_pct
FROM columns LEFT JOIN checked USING (table_name, column_name) GROUP BY table_name, column_name
