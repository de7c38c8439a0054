-- uses: first_of_id
SELECT * FROM first_of_id WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_no) = 1
