-- uses: first_of_id, first_hits, batch_records
WITH completed AS (
    SELECT m.id, m.title, coalesce(m.release_date, h.release_date) AS release_date,
           if(m.budget = 0, b.budget, m.budget)::DOUBLE AS budget,
           if(m.revenue = 0, b.revenue, m.revenue)::DOUBLE AS revenue
    FROM first_of_id m
    LEFT JOIN first_hits h ON h.title = m.title
    LEFT JOIN (
        SELECT * FROM batch_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) = 1
    ) b ON b.id = m.id
)
SELECT * FROM completed WHERE title IS NOT NULL AND release_date IS NOT NULL AND budget >= 100000 AND revenue >= 100000
