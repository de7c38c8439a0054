-- uses: monthly_totals
WITH years AS (SELECT year, sum(total) AS total FROM monthly_totals GROUP BY year)
SELECT year, total::DOUBLE AS total_revenue, previous::DOUBLE AS prev_year_revenue,
       (total - previous)::DOUBLE AS yoy_change
FROM (SELECT *, lag(total) OVER (ORDER BY year) AS previous FROM years)
