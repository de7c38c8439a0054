-- uses: parsed_movies, first_of_id, completed_movies
SELECT line_no, m.raw_id, m.title,
       CASE WHEN m.id IS NULL THEN 'invalid_id'
            WHEN i.id IS NULL THEN 'duplicate_id'
            WHEN m.title IS NULL THEN 'missing_title'
            WHEN c.id IS NULL THEN 'duplicate_title'
            WHEN c.release_date IS NULL THEN 'missing_date'
            WHEN c.budget = 0 OR c.revenue = 0 THEN 'zero_money'
            WHEN c.budget < 100000 OR c.revenue < 100000 THEN 'below_threshold' END AS reason
FROM parsed_movies m LEFT JOIN first_of_id i USING (line_no) LEFT JOIN completed_movies c USING (line_no)
WHERE reason IS NOT NULL
