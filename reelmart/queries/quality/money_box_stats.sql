-- uses: typed_movies, delivered_facts
WITH amounts AS (
    SELECT stage, unnest(['budget', 'revenue']) AS measure, unnest([budget, revenue])::DECIMAL(24, 4) AS amount
    FROM (SELECT 'raw' AS stage, budget, revenue FROM typed_movies
          UNION ALL SELECT 'clean', budget, revenue FROM delivered_facts)
), boxes AS (
    SELECT stage, measure, quantile_cont(amount, [0.25, 0.5, 0.75]) AS q FROM amounts GROUP BY ALL
), fenced AS (
    SELECT *, amount BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM amounts JOIN boxes USING (stage, measure)
)
SELECT stage, measure, count(*) AS num_values, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
       min(amount::DOUBLE) FILTER (inside) AS whisker_low, max(amount::DOUBLE) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS num_outliers
FROM fenced GROUP BY stage, measure, q
