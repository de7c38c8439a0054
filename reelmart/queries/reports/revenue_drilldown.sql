-- uses: dated_movies
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, count(*) AS num_movies,
       sum(budget)::DOUBLE AS total_budget, sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT *, quarter(full_date)::INTEGER AS quarter FROM dated_movies)
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
