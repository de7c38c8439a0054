-- uses: clean_movies, clean_extended, clean_ratings
WITH counts(table_name, column_name, total_rows, filled_rows, unreadable_rows) AS (
    SELECT 'movies', unnest(['id', 'title', 'release_date', 'budget', 'revenue']), count(*),
           unnest([count(id), count(title), count(release_date), count(budget), count(revenue)]), 0
    FROM clean_movies
    UNION ALL
    SELECT 'extended', unnest(['id', 'genres', 'production_companies', 'production_countries', 'spoken_languages']),
           count(*),
           unnest([count(id), count(genres), count(production_companies), count(production_countries),
                   count(spoken_languages)]),
           unnest([0, 0, 0, count(*) FILTER (NOT $is_pair_list(production_countries)),
                   count(*) FILTER (NOT $is_pair_list(spoken_languages))])
    FROM clean_extended
    UNION ALL
    SELECT 'ratings', unnest(['id', 'avg_rating', 'total_ratings', 'std_dev', 'last_rated']), count(*),
           unnest([count(id), count(avg_rating), count(total_ratings), count(std_dev), count(last_rated)]), 0
    FROM clean_ratings
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS null_rows, unreadable_rows,
       100 * null_rows / nullif(total_rows, 0) AS null_pct
FROM counts
