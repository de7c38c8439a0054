-- uses: monthly_totals
SELECT year, month, total::DOUBLE AS total_revenue, previous::DOUBLE AS prev_month_revenue,
       (total - previous)::DOUBLE AS revenue_change
FROM (SELECT *, lag(total) OVER (ORDER BY year, month) AS previous FROM monthly_totals)
