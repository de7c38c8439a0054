-- uses: dated_movies, stored_genres, stored_ratings
WITH members(level, year, genre_name, id) AS (
    SELECT unnest(['all', 'year']), unnest([NULL, year]), NULL, id FROM dated_movies
    UNION ALL
    SELECT unnest(['genre', 'year_genre']), unnest([NULL, year]), genre_name, id
    FROM dated_movies JOIN stored_genres USING (id)
)
SELECT level, year, genre_name, count(*) AS num_movies,
       sum(budget)::DOUBLE AS total_budget, sum(revenue)::DOUBLE AS total_revenue,
       sum(revenue) FILTER (budget > 0) / sum(budget) FILTER (budget > 0 AND revenue IS NOT NULL)
           AS revenue_multiple,
       avg(r.avg_rating) AS avg_rating,
       sum(r.avg_rating * total_ratings) FILTER (total_ratings > 0)
           / sum(total_ratings) FILTER (total_ratings > 0 AND r.avg_rating IS NOT NULL) AS weighted_rating
FROM members JOIN wh_movies USING (id) LEFT JOIN stored_ratings r USING (id)
GROUP BY level, year, genre_name
