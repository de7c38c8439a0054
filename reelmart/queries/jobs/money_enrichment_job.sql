-- uses: fill_release_dates, first_hits
SELECT id, batch_no, regexp_replace(title, '[\r\n]', ' ', 'g') AS title, m.release_date,
       if(m.budget = 0 AND h.budget > 0, h.budget, m.budget) AS budget,
       if(m.revenue = 0 AND h.revenue > 0, h.revenue, m.revenue) AS revenue
FROM (
    SELECT *, (row_number() OVER (ORDER BY line_no) + 999) // 1000 AS batch_no
    FROM fill_release_dates WHERE budget = 0 OR revenue = 0
) m JOIN first_hits h USING (title)
WHERE NOT (coalesce(h.budget, 0) = 0 AND coalesce(h.revenue, 0) = 0)
