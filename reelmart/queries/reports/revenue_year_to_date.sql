-- uses: monthly_totals
SELECT m.year, m.month, m.total::DOUBLE AS total_revenue,
       (sum(e.total) FILTER (e.year = m.year))::DOUBLE AS ytd_revenue,
       (sum(e.total) FILTER (e.year < m.year))::DOUBLE AS prev_ytd_revenue
FROM monthly_totals m JOIN monthly_totals e ON e.year IN (m.year, m.year - 1) AND e.month <= m.month
GROUP BY m.year, m.month, m.total
