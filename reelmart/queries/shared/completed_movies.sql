-- The deduplicated movies after both lookups.
-- uses: first_of_title, first_hits, batch_records
SELECT m.id, m.line_no, m.title, coalesce(m.release_date, h.release_date) AS release_date,
       if(m.budget = 0, coalesce(b.budget, 0), m.budget) AS budget,
       if(m.revenue = 0, coalesce(b.revenue, 0), m.revenue) AS revenue
FROM first_of_title m
LEFT JOIN first_hits h ON h.title = m.title
LEFT JOIN (
    SELECT * FROM batch_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) = 1
) b ON b.id = m.id
