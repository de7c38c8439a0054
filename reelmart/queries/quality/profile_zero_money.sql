-- uses: typed_movies, fill_zero_money
WITH movies AS (
    SELECT stage, if(budget = 0 OR revenue = 0, 'Either Zero', 'Both Non-zero') AS actual
    FROM (SELECT 'raw' AS stage, budget, revenue FROM typed_movies
          UNION ALL SELECT 'filled', budget, revenue FROM fill_zero_money)
)
SELECT stage, category, count(*) FILTER (actual = category) AS row_count,
       100 * row_count / nullif(count(actual), 0) AS pct
FROM (VALUES ('raw', 'Either Zero'), ('raw', 'Both Non-zero'),
             ('filled', 'Either Zero'), ('filled', 'Both Non-zero')) cells(stage, category)
LEFT JOIN movies USING (stage) GROUP BY stage, category
